"""Streaming variants that keep results current while history arrives."""
