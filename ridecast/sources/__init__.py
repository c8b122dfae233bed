"""Readers for the raw inputs and the keyed table store."""
