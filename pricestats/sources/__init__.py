"""Readers for the survey's input tables and writers for its stage tables."""
