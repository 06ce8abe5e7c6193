"""Sales reports over order lines and ad rows."""
