"""Structured Streaming sources, stateful and stateless operators, and sinks."""
