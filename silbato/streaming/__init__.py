"""Structured Streaming jobs: keep the raw snapshot and the referee ranking current as responses arrive."""
