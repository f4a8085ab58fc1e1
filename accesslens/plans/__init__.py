"""Runnable jobs: each takes a session and the folder holding the input tables.

A job reads ``query_log``, ``column_catalog``, ``stored_events`` and
``stored_snapshot`` from ``<folder>/<name>.parquet``, runs operators from
:mod:`accesslens.operators`, writes the stored tables it owns into the table
store, and returns its result as a DataFrame.
"""
