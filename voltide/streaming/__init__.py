"""Structured Streaming jobs that keep keyed tables current as landings arrive.

Each job reads its landed tables as a file stream, keeps per-key state in
Spark's checkpointed state store, and hands every micro-batch to an idempotent
``foreachBatch`` merge into a keyed table.  A restart resumes from the
checkpoint; a replayed micro-batch merges to the same table, so nothing is lost
or applied twice.
"""
