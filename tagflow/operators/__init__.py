"""Generic change-log operators: plain DataFrame-to-DataFrame functions taking column names.

A *log* is an append-only DataFrame with an order column (``seq`` by default); a *table*
holds one row per key. Nothing here knows the establishment or tag fields except the
status projection in :mod:`tagflow.operators.joins`.
"""
