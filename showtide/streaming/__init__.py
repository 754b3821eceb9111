"""Structured Streaming jobs that process incoming view log files."""
