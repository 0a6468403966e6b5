"""Structured Streaming jobs that keep stored tables up to date, built from the batch operators."""
