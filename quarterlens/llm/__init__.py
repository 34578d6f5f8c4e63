"""Prepare a text corpus for language-model training: filter, deduplicate, redact, mix, pack and shard it.

Most operators take a DataFrame with an integer ``doc_id`` and a string ``text``. Nothing else in
the library depends on this package.
"""
