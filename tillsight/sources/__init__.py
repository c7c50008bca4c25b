"""Readers and writers for input tables, landed files, saved models and job outputs."""
