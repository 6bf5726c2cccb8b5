"""Readers and writers: input tables, text files, zip archives, result stores and scratch space."""
