"""Structured Streaming jobs, sinks, monitoring, and the batch replay of
micro-batch semantics."""
