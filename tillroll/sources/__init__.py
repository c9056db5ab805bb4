"""Readers for the raw sales inputs and the published warehouse."""

from tillroll.sources.tables import SalesInputs, read_inputs

__all__ = ["SalesInputs", "read_inputs"]
