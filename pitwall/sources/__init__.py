"""Readers: stored tables, landed feed snapshots and broker topic dumps."""
