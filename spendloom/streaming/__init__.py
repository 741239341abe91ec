"""Structured Streaming versions of the jobs, plus live monitors. Replaying a micro-batch is idempotent."""
