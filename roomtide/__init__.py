"""Chat and gift analytics for a live-streaming site, as Spark batch and streaming jobs."""

__version__ = "0.2.0"
