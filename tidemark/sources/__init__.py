"""Readers and writers: project tables, text lines, topics and sockets."""
