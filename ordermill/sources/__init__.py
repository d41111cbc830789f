"""Readers for the change feed, the source tables and their configuration."""
