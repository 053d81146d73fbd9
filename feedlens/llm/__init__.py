"""Corpus preparation for language-model training.

Cleaning, deduplication, mixing, sharding and packing of documents, archives of
raw pages, and search over embeddings. Nothing else in feedlens imports this
subpackage.
"""
