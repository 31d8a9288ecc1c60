"""Structured Streaming forms of the jobs.

Each job reads a landing folder of Parquet files as a stream (oldest file first) and handles every
micro-batch in ``foreachBatch`` with the same DataFrame operators as the batch jobs. Results and state
go to exactly-once tables keyed by batch id, so a restart from the checkpoint neither loses nor repeats
rows.
"""
