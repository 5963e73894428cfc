"""Structured Streaming jobs that keep the master table and report metrics up to date.

Each job checkpoints to ``_stream`` under its target ``Store``, and micro-batch writes are
idempotent. Restarting a job on the same store therefore resumes it without losing or duplicating
rows. No watermarks are used, because late billing data must never be dropped.
"""
