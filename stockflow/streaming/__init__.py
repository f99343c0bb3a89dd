"""Structured Streaming jobs fed by dump deliveries as they land.

Deliveries arrive as Parquet files of snapshot rows (28 fields plus
``dump_dir`` and ``loaded_at``) in a landing folder, read in landing order.
Each job keeps its progress in a checkpoint folder and writes every
micro-batch idempotently, keyed by batch id, so a restart neither loses nor
double-counts a delivery.
"""
