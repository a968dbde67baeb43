"""Reusable column expressions: CSV text decoding and name lists."""
