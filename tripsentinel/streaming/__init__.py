"""Structured Streaming jobs over a landing folder of trip CSV lines."""
