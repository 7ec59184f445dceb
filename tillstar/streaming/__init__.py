"""Structured Streaming jobs that consume the order feed.

Changes can arrive days late or be duplicated, and each must be applied exactly once. A watermark
would drop late data, and streaming state without a watermark would grow without bound. Each job
therefore stores its state in partitioned warehouse tables. A micro-batch reads only the days or
blocks it touches and recomputes only the affected orders, sales, customers or stores. Each batch
ends in a single commit and is idempotent on replay, so every job is safe to stop and resume.
"""
