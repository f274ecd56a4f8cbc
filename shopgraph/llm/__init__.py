"""Preparation of text corpora for training: scans, filters, deduplication, mixing and token files.

Each module holds one operator with its own interface; ``queries`` applies the operators to a folder
of tables (``documents``, ``pages``, ``benchmark``, ``labels``).
"""
