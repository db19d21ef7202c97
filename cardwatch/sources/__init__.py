"""Readers and writers: input files, keyed payment stores, the message topic and the run store."""
