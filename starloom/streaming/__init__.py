"""Structured Streaming jobs.

Each job takes streaming DataFrames and returns a ``DataStreamWriter``; the caller sets the checkpoint
location and trigger and starts it. A companion ``(spark, data_dir)`` function replays stored tables
through the job, stopping and resuming it between micro-batches.

Data from the API and its log can arrive arbitrarily late, so no job sets a watermark or drops late rows.
State therefore grows with the number of keys. Start the jobs in a session from
``create_streaming_session``, which keeps their state on disk.
"""
