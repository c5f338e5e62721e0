"""Structured Streaming jobs: decoding, scoring, quarantine and replay."""
