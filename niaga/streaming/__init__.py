"""Structured Streaming jobs with checkpointed progress and batch-keyed, replay-safe writes."""
