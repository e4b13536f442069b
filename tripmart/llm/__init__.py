"""Operators over a training corpus: scoring, cleaning, deduplication,
tokenization and sharding of text documents and embeddings."""
