"""Keyed, windowed and stateful operators over DataFrames."""
