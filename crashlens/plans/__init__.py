"""Analyses, breakdowns, quality checks, estimates and the batch report."""
