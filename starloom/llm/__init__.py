"""Operators for preparing text corpora, each a Spark job over whole tables."""
