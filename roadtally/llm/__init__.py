"""Preparing text corpora for training language models: filtering, deduplication, sharding, formatting, tokens.

Every operator takes DataFrames and returns DataFrames.  Nothing else in the
library imports this package.
"""
