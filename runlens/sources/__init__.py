"""Readers for the declared sources, and readers and writers for the stored tables."""
