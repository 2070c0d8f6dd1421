"""Readers for raw JSON files in nested folders and for the archived datasets used as job input."""
