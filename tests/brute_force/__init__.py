"""Brute-force Python reference implementations for results that cannot be expressed in SQL."""
