"""Preparation of language-model training data: documents, conversations and embeddings.

Nothing else in the library imports this subpackage.
"""
