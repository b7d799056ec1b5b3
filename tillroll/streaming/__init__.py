"""Incremental ingestion of the purchase log and merge-maintained tables."""
