"""Scalar column helpers: time units, portable hashing, URL paths and JSON encoding."""
