"""Readers and writers for topic archives and the typed tables decoded from them."""
