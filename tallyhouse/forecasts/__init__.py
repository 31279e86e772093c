"""Projections and risk scores. Unlike the governed metrics, these are model estimates."""
