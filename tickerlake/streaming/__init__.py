"""Structured Streaming: the price refresh applied as stock runs land."""
