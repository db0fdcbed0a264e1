"""Structured Streaming jobs over logs that arrive as files.

Every job keeps its progress in a checkpoint folder, so it can be stopped and
restarted at any point.  Jobs whose result is a plain filter (ingest) use
Spark's exactly-once file sink; jobs that keep exact per-day numbers as late
rows arrive use ``foreachBatch`` with state tables keyed by batch id, which a
replayed batch overwrites rather than adds to.
"""
