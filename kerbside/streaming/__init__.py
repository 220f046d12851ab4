"""Structured Streaming jobs that keep tables and documents up to date as data arrives."""
