"""Readers and writers: declared schemas, the postings feed, published levels."""
