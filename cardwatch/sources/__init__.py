"""Readers and writers: the landed topic feed, CSV exports, the topic, staging files
and the warehouse."""
