"""Prepayment models: splitting and encoding the panel, fitting, scoring and validating."""
