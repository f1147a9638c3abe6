"""Operators for preparing language-model training data on Spark.

Each module holds one operator over a table of documents or vectors: scoring
(toxicity, quality, masked language model), near-duplicate search, line
templates, tokenization and packing.  ``jobs`` applies them to the tables of a
folder with production parameters.
"""
