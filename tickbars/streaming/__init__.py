"""Structured Streaming jobs: watermarked bars, sinks, replay and state."""
