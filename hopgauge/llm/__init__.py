"""Operators that prepare a text corpus for training a language model.

Documents are rows with ``doc_id`` and ``text`` columns. Each operator reads only the columns it
references, so additional columns can have any name. Rows with a null or duplicate ``doc_id`` are
processed normally, and two rows are the same document only if their ``text`` also matches.
"""
