"""Column expressions: text clean-up, sales keys, contact and ID checks, export cell parsing, format checks, HTML."""
