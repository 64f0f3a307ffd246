"""Structured Streaming jobs that incrementally update a stored table as files arrive in an input table's directory.

Each run processes all available files in micro-batches of at most ``files_per_batch`` files and returns the table.
If ``poll_seconds`` is set, it keeps running and polls for new files. A rerun with the same ``output_dir``, whether
scheduled or after an interruption, resumes from the checkpoint with exactly-once semantics.

Late rows are never dropped, so there are no watermarks and the state grows with the number of keys. The state holds
a few values per key and is distributed across the cluster; ``build_session`` configures RocksDB as the state store.
"""
