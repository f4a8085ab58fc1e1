"""Operators for preparing text corpora: filtering, deduplication, scoring, tokens, packing.

Each module holds one operator that takes and returns DataFrames; ``jobs`` runs
them over a folder of tables. Operators read only the columns they name, so
further columns of any name and type may be present.
"""
