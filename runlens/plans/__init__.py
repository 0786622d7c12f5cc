"""Batch jobs that keep the stored tables up to date. Every job is safe to rerun."""
