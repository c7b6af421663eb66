"""Readers for trips, erasure lists and zone lookups."""
