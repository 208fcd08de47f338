"""Structured Streaming jobs that keep stored tables up to date.

Each job returns a `DataStreamWriter`, so the caller chooses the trigger and starts the query.
"""
