"""Structured Streaming jobs that incrementally update result tables and accept arbitrarily late data.

Records can arrive days late, so a watermark would either drop them or hold days of state in
executor memory. State that grows over time is therefore stored in tables, partitioned by day and then
by time or key, so each batch reads and rewrites only the affected partitions. Spark's state store holds only
fixed-size state.

Each ``live_*`` function takes any streaming DataFrame and returns an unstarted ``StreamingJob``. Each
``stream_*`` job replays a stored table through it in several batches and returns the final result.
"""
