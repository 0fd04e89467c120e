"""Incremental versions of the analyses over extract files that keep arriving."""
