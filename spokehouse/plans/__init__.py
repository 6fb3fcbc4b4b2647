"""Batch jobs: each reads its input, applies operators and commits its output."""
