"""Batch jobs that load postings from job boards into staging, core, marts and facts."""
