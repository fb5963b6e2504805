"""Structured Streaming jobs. Each one resumes from its own checkpoint on restart."""
