"""Row-level expressions for payload parsing, time arithmetic and text tokenization."""
