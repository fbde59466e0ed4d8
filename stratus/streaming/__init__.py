"""The pipeline's timers as Structured Streaming queries.

Polling and processing run as micro-batches over file streams, with progress
in a checkpoint; every write is keyed by the micro-batch id, so a replayed
batch replaces its own output instead of adding to it. Hourly means keep
their running sums in Spark's state store, and rolling means are emitted
once event time has moved past a window's end.
"""
