"""Jobs that run the streaming detector on the stored topic."""
