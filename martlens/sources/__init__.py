"""Reading, staging, cleaning and writing tables."""
