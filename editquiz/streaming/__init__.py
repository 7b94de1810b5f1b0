"""Structured Streaming jobs that keep the revision, activity and count tables current."""
