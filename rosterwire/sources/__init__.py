"""Batch and streaming readers for landed messages and other input tables."""
