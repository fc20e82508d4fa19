"""Operators that prepare training data for language models from documents, pages and embeddings."""
