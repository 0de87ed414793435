"""Structured Streaming loaders: weekly drops arrive as files and each micro-batch is loaded like a run."""
