"""Structured Streaming jobs that incrementally update warehouse tables.

Log rows can arrive weeks late and must never be dropped, so watermarks cannot evict per-event
state. That state is kept in tables, which grow on shared storage and are read by time range.
Spark's state store only holds state bounded by the number of users. Each micro-batch appends a
separate load to the state tables, and these loads are compacted periodically.

Each function returns a ``DataStreamWriter``; choose a trigger and start it.
"""
