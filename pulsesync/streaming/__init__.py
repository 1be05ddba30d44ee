"""Structured Streaming jobs over arriving heartbeat files.

Every job reads the heartbeat files as a stream with the declared schema,
keeps its progress in a checkpoint folder, and applies each micro-batch
through ``foreachBatch`` to tables under a state folder.  Writes are made
exactly-once by :class:`~pulsesync.streaming.batchlog.BatchLog`: a batch's
files only count once its commit marker is written, and a replayed batch
whose marker exists is skipped, so a restart after a failure never loses or
double-counts rows.
"""
