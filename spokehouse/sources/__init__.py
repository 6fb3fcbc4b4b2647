"""Readers and writers for trip files, CSV exports and stored tables."""
