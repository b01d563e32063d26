"""Operators for preparing training data: fingerprints, deduplication, packing, quality and
language scoring, source mixing, token counts, vector search and secret scans.

Each operator module takes DataFrames and column names; :mod:`tally.llm.jobs` holds the jobs
that run them over the tables of a data folder.
"""
