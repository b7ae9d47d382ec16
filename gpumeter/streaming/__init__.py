"""Structured Streaming jobs that update tables as telemetry arrives.

Samples can arrive weeks late and must still be billed, so no job drops late data by default.
A micro-batch replayed after a failure overwrites its earlier output, which gives every job
exactly-once semantics across restarts.
"""
