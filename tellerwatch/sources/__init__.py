"""Data sources and sinks: tables, the message topic, export files and stores."""
