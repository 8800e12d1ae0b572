"""Jobs that convert transactions to and from messages and export files."""
