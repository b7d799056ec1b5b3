"""Readers, writers and row-level gates for the three raw tables."""
