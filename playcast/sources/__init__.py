"""Data sources and sinks: input tables, raw files, providers and stored tables."""
