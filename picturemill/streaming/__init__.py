"""Streaming jobs. Each reads a folder of Parquet files as a stream and maintains a table under ``output``.

Records can arrive days late and must still be processed, so no job sets a watermark; state is kept in RocksDB
rather than on the heap. Every micro-batch is written under its batch ID and reads only the output of earlier
batches, which makes replaying it after a restart idempotent.
"""
