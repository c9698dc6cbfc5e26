"""Continuous versions of the jobs: Structured Streaming with checkpoints.

Every job reads its logs from the earliest record, keeps its state in Spark's state store
or in versioned snapshot tables, and resumes from its checkpoint after a stop with the same
final result. Keys never expire: there is no watermark.
"""
