"""Structured Streaming jobs over the request log, the click log and country lookups.

Appends go through Spark's file sink, which is exactly-once given the
checkpoint. Running aggregates are kept in checkpointed state and each
micro-batch appends the updated absolute values to a changelog; a reader
takes the latest batch per key, so a replayed batch only repeats values.
"""
