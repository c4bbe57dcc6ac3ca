"""Data quality and operational reports for the lake, staging, core and the run log."""
