"""Jobs: each reads the landed tables under a base folder and returns a DataFrame."""
