"""Operators that prepare a document collection for training language models.

Each module holds one operator with its own interface; ``queries`` applies them to the standard
tables of a folder.  Nothing outside this subpackage depends on it.
"""
