"""Batch jobs. Each takes a session and the folder of the input tables and returns its result."""
