"""Batch jobs that write tables and documents. Each is safe to rerun after an interruption at any point."""
