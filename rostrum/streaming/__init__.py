"""Structured Streaming versions of the keyed upserts and table refreshes.

Each stream reads new input files as micro-batches and merges every batch into snapshot
tables with ``foreachBatch``.  Merges are idempotent (latest ``seq`` per key wins, records keep
their natural identity), so a batch replayed after a failure or restart changes nothing.
"""
