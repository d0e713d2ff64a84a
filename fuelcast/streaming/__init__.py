"""Structured Streaming versions of the incremental jobs.

Each job takes a streaming DataFrame, runs it to a file sink with a
checkpoint (so a restart neither loses nor double counts input) and returns
the current result read from the sink.
"""
