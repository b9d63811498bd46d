"""Structured Streaming jobs that incrementally update verdicts, metrics and the clean corpus."""
