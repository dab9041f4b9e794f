"""Preparing text corpora for training language models.

Each module holds one operation on a table of texts: license scans, benchmark
decontamination, coded token files, exact and near deduplication, toxicity,
personal data, quality, web archives and sequence packing. ``queries`` applies
them to the tables of a folder.
"""
