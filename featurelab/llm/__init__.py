"""Operators that turn a raw corpus into training data for language models.

They take a documents table with the columns ``doc_id`` (an integer) and ``text``; some also use
``lang`` or ``source``. ``jobs`` runs each operator on the tables in a data directory and reports
per-row results, while ``exports`` writes the output texts, shards and token ids.
"""
