"""Incremental jobs over the payments feed with Structured Streaming."""
