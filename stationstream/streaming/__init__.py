"""Structured Streaming jobs over the topic.

Each job reads the topic as a stream and keeps its own checkpoint.  Sinks
are written per micro-batch into ``batch_id=<n>`` partitions with overwrite,
so a micro-batch replayed after a failure replaces its own output and a
restart from the checkpoint neither loses nor duplicates rows.
"""
