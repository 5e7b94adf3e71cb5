"""Batch jobs that maintain the warehouse's user and school tables."""
