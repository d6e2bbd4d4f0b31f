"""Structured Streaming jobs.

Each job reads a table folder (or a Kafka topic) as a stream, keeps its read
progress and state in a checkpoint below the shared checkpoint root, and
writes with exactly-once effect: file sinks commit through Spark's sink log,
and ``foreachBatch`` writers overwrite the output of their own batch id, so a
batch replayed after a failure replaces what it wrote instead of adding to it.
"""
