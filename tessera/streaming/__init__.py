"""Structured Streaming versions of the incremental jobs.

Counts are kept by Spark's stateful aggregation in update mode, so their
state and the source progress live in the query's checkpoint.  Each
micro-batch's updated rows are published with ``foreachBatch`` into a
folder named after the batch id; a replayed batch overwrites its own folder,
so a restart never publishes a row twice.  The current result is, per key,
the row from the newest batch (:func:`tessera.streaming.publish.current_view`).

No watermark is set: late rows must still count in their own group, so
state is kept for every group seen (hours, response codes, order-type and
address pairs).  On a cluster, use the RocksDB state store provider so that
state larger than memory spills to local disk and is checkpointed
incrementally.
"""
