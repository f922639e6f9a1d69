"""Structured Streaming jobs over the postings feed and the events table."""
