"""General-purpose operators for writing DataFrames to named files and acting on DataFrames of files."""
