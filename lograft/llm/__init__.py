"""Operators that prepare text corpora, chats and embeddings for training models."""
