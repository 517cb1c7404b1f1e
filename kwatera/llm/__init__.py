"""Operators that prepare text corpora for training language models.

Each module holds one operator with its own general interface; ``jobs`` applies
them to whole tables.  Python workers import this package, so it must be
installed on the executors (or shipped with ``--py-files``).
"""
