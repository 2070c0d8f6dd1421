"""Maintenance jobs not covered by the insert-only load: merges, late data, erasure and exports."""
