"""Preparing text corpora for training: each module is one operator over DataFrames."""
