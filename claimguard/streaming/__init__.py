"""Structured Streaming versions of claim intake, audit and fraud checks."""
