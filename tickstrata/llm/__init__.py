"""Corpus preparation for LLM training: filtering, deduplication, mixing, tokenization and web archives.

Document operators expect ``doc_id`` and ``text`` columns. The rest of the library does not depend on this package.
"""
