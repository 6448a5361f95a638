"""Streaming jobs that update their results incrementally as input files arrive.

Each job stores its checkpoint and tables under `output`. When restarted with the same `output`, it
processes only new files, with exactly-once semantics.

Duplicates and late rows can arrive with unbounded delay, so no watermark could safely evict
streaming state. Per-row state is therefore stored in Parquet tables, and each micro-batch reads
only the part relevant to it.
"""
