"""Jobs: operators wired to stored tables, reports composed from operators."""
