"""Structured Streaming forms of ingest, deduplication, current state and payment upserts.

Every query checkpoints its progress, so a restart from the same checkpoint
resumes where it stopped. Sinks are exactly-once: the file sink's commit log,
or ``foreachBatch`` writes keyed by a micro-batch id that Spark replays
unchanged after a failure.
"""
