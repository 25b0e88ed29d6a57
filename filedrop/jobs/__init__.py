"""Batch jobs for file exchange. Each takes DataFrames and trees, and runs unchanged against live storage."""
