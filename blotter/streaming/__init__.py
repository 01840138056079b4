"""Checkpointed Structured Streaming jobs. Writes to storage are idempotent across micro-batch retries."""
