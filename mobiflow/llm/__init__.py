"""Preparing text corpora for language-model training: filters, deduplication, tokens and packing.

Each module holds one operator, DataFrame in and DataFrame out, and a job over a data folder
that applies it to the whole ``documents`` (or ``embeddings``) table. Null texts count as empty,
repeated rows are each answered, empty tables give empty results, and columns an operator does
not need are ignored, whatever their names.
"""
