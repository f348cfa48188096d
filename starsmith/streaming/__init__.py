"""Structured Streaming jobs that update the warehouse as data arrives."""
