"""Read-only reports that complement the governed marts and share their metric definitions."""
