"""Structured Streaming jobs for feeds with at-least-once, out-of-order delivery."""
