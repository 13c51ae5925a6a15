"""Structured Streaming over the log: subscribe to a topic from a start position, write
micro-batches exactly once, consume as named groups, and keep end offsets and lag current."""
