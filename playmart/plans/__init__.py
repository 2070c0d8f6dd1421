"""Warehouse workflows: reset, stage, load the star schema and audit."""
