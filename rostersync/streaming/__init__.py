"""Structured Streaming: keep the roster's latest records and the user diff current."""
