"""Text corpus preparation for language-model training: filtering, deduplication, scoring, formatting and packing.

Documents are rows with `doc_id` and `text` columns. Nothing else in the library depends on this package.
"""
