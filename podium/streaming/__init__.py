"""Structured Streaming jobs; each resumes from the checkpoints in its output directory."""
