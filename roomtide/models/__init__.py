"""Models trained on the chat and gift archives."""
