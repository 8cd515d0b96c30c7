"""The continuous request-scoring query (Structured Streaming)."""
