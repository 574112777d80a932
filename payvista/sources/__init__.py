"""Readers and writers at the edges: raw inputs, stored tables, CSV exchange."""
