"""Preparation of text corpora for language-model training, as Spark jobs.

Each module holds one operator with its own general interface; ``queries`` applies the
operators to the corpus tables (documents, labels, pages, embeddings).
"""
