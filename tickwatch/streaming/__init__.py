"""Continuous versions of the detectors, with durable per-symbol state."""
