"""Readers and writers for broker logs, text logs and topic sinks."""
