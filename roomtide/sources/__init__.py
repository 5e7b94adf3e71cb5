"""Data sources: the message log, Parquet tables, text exports, databases and dictionaries."""
