"""Preparing text corpora for language-model training.

Each module holds one operator over DataFrames; ``jobs`` applies them to the
corpus tables (documents, pages, conversations, embeddings, benchmark).
"""
