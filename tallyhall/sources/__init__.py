"""Readers and sinks: input tables, stored tables, the raw zone, CSV, JSON and databases."""
