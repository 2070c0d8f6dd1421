"""Listening behaviour models, each evaluated against a baseline on held-out data."""
