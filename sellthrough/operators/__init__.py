"""DataFrame -> DataFrame operators over the fact table and its side tables."""
