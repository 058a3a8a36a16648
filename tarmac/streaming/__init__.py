"""Structured Streaming versions of the delay jobs.

Streams read the delivered tables as file streams in micro-batches.  Each
micro-batch is written with ``foreachBatch`` into its own folder
``batch_id=<n>`` of a change log, overwritten when a batch is replayed, so a
restart from the checkpoint neither loses nor doubles rows.  Tables keyed by
flight are read back by keeping the newest version per key (merge on read);
aggregates are kept as per-batch deltas that retract the contribution of a
replaced version and add that of the new one.
"""
