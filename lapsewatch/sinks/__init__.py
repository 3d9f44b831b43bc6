"""Atomic sinks: an interrupted or repeated run never leaves a partially written table."""
