"""Structured Streaming versions of the load: the feed arrives as files,
one delivery per run, and each micro-batch is processed in run order."""
