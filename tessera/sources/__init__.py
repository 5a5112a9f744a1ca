"""Readers and writers: the service's tables, export files, the lines table and the tile table."""
