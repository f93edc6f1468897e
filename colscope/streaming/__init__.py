"""Structured Streaming jobs: profiles and checks kept current as rows arrive.

Every job checkpoints its progress. Sinks are exactly-once: either Spark's
file sink, or ``foreachBatch`` writing each micro-batch to its own
batch-numbered partition with overwrite, so a batch replayed after a restart
replaces its earlier output instead of adding to it.
"""
