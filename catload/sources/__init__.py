"""Readers for the raw feed, typed deliveries and stored tables."""
