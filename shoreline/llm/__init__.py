"""Preparing text corpora for language-model training.

URL filtering, main-text extraction, quality scoring, exact and near
deduplication of documents, lines, passages and vectors, source mixing and
sequence packing. Each module holds one operator over DataFrames;
``jobs`` applies them to a folder of tables.
"""
