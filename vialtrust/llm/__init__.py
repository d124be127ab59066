"""Operators that prepare text corpora for training language models.

Each module holds one operator over DataFrames of documents, pages or conversations;
`queries` applies them to whole tables. Nothing outside this package depends on it.
"""
