"""Distributed building blocks: global ranking, tiles, latest rows, data quality."""
