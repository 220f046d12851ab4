"""Skew-aware primitives that preserve exact results and parallelism when the data has hot keys."""
