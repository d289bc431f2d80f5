"""Readers and writers: input tables, topics, the CSV history and stored results."""
