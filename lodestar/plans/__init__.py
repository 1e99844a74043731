"""Jobs: each reads the raw tables under a folder, composes operators and returns a DataFrame."""
