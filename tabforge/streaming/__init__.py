"""Structured Streaming jobs over the daily feed, with checkpointed progress
and idempotent writes so that stops and restarts neither lose nor repeat lines."""
