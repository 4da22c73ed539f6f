"""Readers for landed inputs: file listings, ZIP archives, staged lines and tables."""
