"""Warehouse layout and the load plans that write it."""
