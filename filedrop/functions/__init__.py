"""Column expressions for paths, file names, timestamps, text and inbound records."""
