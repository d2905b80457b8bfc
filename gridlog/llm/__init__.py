"""Preparing text corpora for language-model training: filters, near-duplicates, mixing, tokens.

Each module holds one operator as functions from DataFrames to DataFrames; ``queries``
applies them to the tables of a data folder.
"""
