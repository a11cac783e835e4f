"""Readers and writers: stored tables, raw export grids, JSON payloads and sinks."""
