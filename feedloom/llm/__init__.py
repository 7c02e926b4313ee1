"""Operators that prepare text corpora for training language models.

Each takes a DataFrame of documents with ``doc_id`` and ``text`` columns, plus ``source`` or ``lang``
where documented. Other columns are never read, regardless of their names.
"""
