"""Readers and writers: tables, topic records, sinks."""
