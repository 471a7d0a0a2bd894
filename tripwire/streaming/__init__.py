"""Structured Streaming jobs with idempotent, replay-safe sinks.

Every sink writes a micro-batch into its own ``batch_id=N`` partition with
dynamic partition overwrite, so a batch retried after a failure replaces its
own output instead of adding to it.  Aggregating jobs run in update mode and
write a change log; the current result is the latest row per key.
"""
