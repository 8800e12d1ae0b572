"""Alert reporting jobs."""
