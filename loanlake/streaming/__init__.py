"""Incremental and streaming versions of the jobs (Structured Streaming).

Every stream keeps its progress (processed files or offsets) and any aggregation state in
a checkpoint folder, so a stopped run resumes where it left off. Sinks are either Spark's
file sink, whose commit log makes appends exactly-once, or ``foreachBatch`` writers that
are idempotent per batch, so a batch replayed after a failure changes nothing twice.
"""
