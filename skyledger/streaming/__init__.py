"""Structured Streaming jobs.  Each consumes landed rows as they arrive,
keeps its progress in a checkpoint, and writes through ``foreachBatch``
with idempotent, partition-scoped rewrites so that a replayed micro-batch
or a restart changes nothing."""
