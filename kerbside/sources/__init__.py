"""Readers and writers for input data, stored tables, published documents and databases."""
