"""Readers and writers: flat exports, relational sources, tables and published versions."""
