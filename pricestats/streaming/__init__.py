"""Continuous and incremental processing of arriving quotes."""
