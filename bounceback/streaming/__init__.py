"""Structured Streaming jobs that keep labels, features, scores and monitors up to date.

Hospital data can arrive weeks late and more than once, so no job drops late rows. Each job upserts values
that depend only on the set of rows seen so far. Replaying a batch after a failure is therefore idempotent,
and the table converges to the batch result.
"""
