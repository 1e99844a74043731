"""Typed scans of the raw feeds and the curated tables built from them."""
