"""Streaming jobs that incrementally update a stored table as input files arrive.

Corrections can arrive months late, so there are no watermarks. Spark's state store keeps the latest row
per key and emits only the keys updated in a micro-batch. All output rows for those keys are then replaced,
which makes reprocessing a batch after a failure idempotent.
"""
