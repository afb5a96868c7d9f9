"""Readers and writers: landed feeds, stored tables and delimited transfer text."""
