"""Readers for input tables and CSV deliveries, and writers for result tables."""
