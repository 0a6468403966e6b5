"""Operators: DataFrame transformations that neither read nor publish tables."""
