"""Readers and writers for warehouse sources: feeds, lake files and spreadsheets."""
