"""Column expressions for label tests on the crash extracts."""
