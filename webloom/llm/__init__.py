"""Operators that prepare text corpora for training language models.

Each module holds one operator on a DataFrame of documents (or embeddings); ``queries`` applies them
to a folder of tables.  Rows with null or empty texts are part of every result.
"""
