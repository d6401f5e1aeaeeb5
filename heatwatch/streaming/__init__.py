"""Structured Streaming jobs: the speed layer (alerts), the archive feed and live state."""
