"""Example invocations of jobs that take a timestamp or key argument."""
