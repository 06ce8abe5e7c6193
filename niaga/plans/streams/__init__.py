"""Streaming jobs run over the landed tables as sources."""
