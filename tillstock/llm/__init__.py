"""Operators that turn a corpus of documents into training data for language models.

Documents are rows with an integer ``doc_id`` and a ``text``. Spark handles partitioning, shuffles
and joins; per-batch computation runs in NumPy on the executors.
"""
