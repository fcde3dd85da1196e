"""Readers and writers: the raw archive, lookups, stage tables and feed captures."""
