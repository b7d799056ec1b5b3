"""Column-level helpers, each a native Spark expression (no Python UDFs)."""
