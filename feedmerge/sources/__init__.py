"""Readers and writers: landed feed tables, delivered files, raw file bodies."""
