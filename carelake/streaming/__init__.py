"""Structured Streaming versions of the incremental loads.

Every stream writes through ``foreachBatch`` into tables partitioned by the
micro-batch id. A batch replaces only its own partition, and every state
lookup reads only earlier partitions, so a micro-batch that is re-run after a
failure (same id) or delivered again (new id, same rows) changes nothing. The
checkpoint folder lets a restarted stream resume after its last committed
micro-batch.
"""
