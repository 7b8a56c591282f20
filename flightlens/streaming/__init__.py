"""Structured Streaming jobs over on-time lines as they land.

Delivered files land in a folder in arrival (``landed_at``) order; a file
stream reads each new file once.  Progress (which files were read, and the
aggregation state) lives in the query's checkpoint folder, so a stopped
query resumes where it left off.  Results are published per micro-batch
with the batch id, which makes every write idempotent: a batch replayed
after a failure rewrites the same result instead of adding to it.
"""
