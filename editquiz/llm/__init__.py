"""Operators that prepare text corpora for training language models.

Cleaning, near-duplicate and exact-substring removal, scans for secrets,
licences and personal data, language identification, tokenisation and packing.
Each module holds one operator that takes and returns DataFrames; ``queries``
applies them to the tables of a data folder.
"""
