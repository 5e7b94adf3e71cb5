"""Structured Streaming jobs. Restarting a job from its checkpoint does not change its results."""
