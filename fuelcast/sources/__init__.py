"""Readers for the input tables and the sinks that save stages."""
