"""Readers of the raw inputs and the typed table sink."""
