"""Operators that prepare text corpora for language-model training.

Each module holds one operator over a table of documents, pages or vectors:
finding duplicates and leaked benchmark passages, scoring language and
toxicity, tokenizing, indexing vectors, packing web archives and extracting
page text.  Work inside a task runs on whole Arrow batches with numpy.
"""
