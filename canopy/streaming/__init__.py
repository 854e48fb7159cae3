"""Structured Streaming jobs over the delivery feed.

Each micro-batch is merged with ``foreachBatch`` into a log-structured store
(``canopy.operators.store``) whose merge is idempotent, so Spark's
at-least-once replay of a batch after a failure, a restart from the
checkpoint, or a repeated delivery never changes the final result.
"""
