"""Preparing text corpora for language-model training: scans, filters, near-duplicate
detection, source mixing, token files and vector search, each as Spark jobs over DataFrames."""
