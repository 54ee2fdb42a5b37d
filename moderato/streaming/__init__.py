"""Structured Streaming: comment file streams, running counts and sinks."""
