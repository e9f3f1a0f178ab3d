"""Incremental counts and deduplication on Structured Streaming.

Sources are file streams of arriving Parquet files. No watermark is set: the counts must
include records however late they arrive, so state is kept for every key (RocksDB state
store) rather than evicted. Results are exactly once: deduplicated records go to the Parquet
file sink, whose commit log hides files of unfinished batches; running counts are read from
the state that Spark's checkpoints hold.
"""
