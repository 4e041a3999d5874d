"""Batch jobs that update the data lake. Each is idempotent and safe to rerun."""
