"""Warehouse models as DataFrame transformations: staging, dimensions, facts and marts."""
