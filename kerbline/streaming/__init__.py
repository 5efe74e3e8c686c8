"""Structured Streaming jobs.

Each job reads a table's files as they arrive, stores its result and checkpoint in `out_dir`, and
returns the result. By default it stops once all available data is processed, and the next run with
the same `out_dir` resumes from the checkpoint. With a trigger interval in `every`, such as
'1 minute', it keeps running.

Late data is never dropped, so no job sets a watermark. State is stored on disk: keys in the RocksDB
state store, rows in keyed tables.
"""
