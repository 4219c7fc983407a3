"""Structured Streaming jobs that keep warehouse tables up to date.

Readings can arrive hours or days late and must not be dropped, so no job sets a watermark. State
that would otherwise grow unbounded in a state store is kept in tables. Additive counts are appended
and merged on read. Other state is partitioned by date, vehicle bucket and, for timestamped rows,
hour; each micro-batch reads and rewrites only the affected partitions.
"""
