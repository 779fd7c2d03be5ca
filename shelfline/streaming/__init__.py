"""Structured Streaming jobs over landing folders of raw replies.

Replies land as Parquet files in a landing folder (one file per landed
batch of replies).  Every job reads the folder with the declared schema,
keeps its progress in a checkpoint folder, and writes through a sink that
is exactly-once on restart: Spark's file sink (its commit log records
which batches were written) or ``foreachBatch`` writing a folder named by
the batch id, so a replayed batch rewrites the same folder.
"""
