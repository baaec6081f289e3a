"""Corpus preparation for language-model training: cleaning, deduplication, mixing and packing of documents."""
