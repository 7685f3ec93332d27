"""Query operators over sales DataFrames; each returns a lazy DataFrame."""
