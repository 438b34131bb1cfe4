"""Preparing web-scale text for training language models.

Each module holds one operator with its own general interface; ``jobs`` holds
the thin entry points that apply them to landed tables.  Nothing else in the
library imports this subpackage.
"""
