"""Structured Streaming jobs, each of which resumes from the checkpoint in its output directory."""
