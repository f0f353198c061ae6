"""Structured Streaming upkeep jobs over arriving order lines and listings.

Sources are folders that receive Parquet files; every job keeps its
progress in a checkpoint folder, so a stopped job resumes where it left
off without losing or double-counting a line.  Sinks are exactly-once:

* appended rows go to the Parquet file sink, whose commit log lists only
  complete batches;
* running aggregates emit changed keys per micro-batch (update mode); each
  batch is written by ``foreachBatch`` to its own ``batch_id=N`` folder,
  overwritten if the batch is replayed after a failure, and readers keep
  the newest row per key.  Writing only the changed keys keeps every batch
  proportional to its input, not to the size of the result.
"""
