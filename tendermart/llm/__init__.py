"""Preparation of training data for language models: operators over tables of
documents, web pages, conversations and embeddings."""
