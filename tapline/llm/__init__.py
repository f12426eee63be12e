"""Operators that prepare text corpora for language-model training.

Each module holds one operator: general DataFrame functions first, then the
job that applies it to the tables in a folder.
"""
