"""Text preprocessing for language model training: extraction, filtering, deduplication, tokenization and packing.

Unless documented otherwise, operators read the `doc_id` (integer) and `text` columns and treat null text as
empty. Other columns may have any name: reports ignore them, and the `drop_*` filters pass them through
unchanged. Nothing else in voltrail imports this package.
"""
