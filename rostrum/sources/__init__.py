"""Readers for the raw inputs and sinks for the serving tables."""

from rostrum.sources.tables import read_input, read_inputs

__all__ = ["read_input", "read_inputs"]
