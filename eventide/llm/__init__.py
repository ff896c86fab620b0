"""Preparation of text corpora for training language models.

One module per operation: quality scoring, exact and near duplicate removal,
surrogates for personal data, source mixing, token shards, sequence packing,
web archives, main-text extraction and exact vector search. ``jobs`` applies
each of them to the tables of a folder.
"""
