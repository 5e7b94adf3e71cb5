"""Idempotent sinks whose writes can be retried after a failure without data loss or duplicates."""
