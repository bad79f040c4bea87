"""Streaming forms of the jobs: micro-batch runners with replay-safe outputs and durable state."""
