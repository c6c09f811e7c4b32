"""Readers for raw inputs: paged JSON feeds and zipped delimited archives."""
