"""Incremental feeds: order snapshots, reviews and daily sales as streams."""
