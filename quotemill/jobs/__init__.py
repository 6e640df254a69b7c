"""Batch jobs that run the models, write warehouse tables and report results."""
