"""Maintain the mapping from published place names to airports."""
