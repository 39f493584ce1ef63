"""Structured Streaming jobs over the live run feed. Each job resumes from its checkpoint on restart."""
