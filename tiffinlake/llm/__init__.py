"""Text corpus preparation for language model training: extraction, filtering, deduplication, packing and sharding.

Documents have an integer `doc_id` and a `text` column. Nothing else in the library depends on this package.
"""
