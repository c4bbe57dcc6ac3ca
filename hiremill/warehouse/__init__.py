"""Warehouse storage: table definitions, atomic releases and the run log."""
