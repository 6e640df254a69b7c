"""Structured Streaming queries that incrementally update warehouse tables as data arrives."""
