"""Structured Streaming versions of the incremental jobs.

Each job reads its input table folder as a file stream, keeps what it must
remember in Spark's checkpointed state or in appended table parts keyed by
micro-batch id, and can be stopped and resumed without loss or duplicates.
"""
