"""Readers for the input tables: parsed access records, raw log lines and
saved isolation-forest detectors."""
