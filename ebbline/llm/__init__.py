"""Text corpus preparation for language-model training: filter, deduplicate, mix, tokenize, shard.

Operators take a DataFrame of documents with ``doc_id`` (long) and ``text`` columns. A word is a run
of characters other than ASCII whitespace. Nothing else in the library depends on this package.
"""
