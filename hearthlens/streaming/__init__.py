"""Structured Streaming jobs that incrementally update stored results as survey data arrives."""
