"""Structured Streaming jobs over live ratings and scoring requests.

Each job writes to an ``Output`` directory. ``start`` takes streaming DataFrames from any source and returns the
running queries; ``read`` returns the current result. The directory holds the checkpoints and every sink is idempotent
per micro-batch, so a job restarted on the same directory resumes without losing or duplicating rows.
"""
