"""Column expressions for payload validation, time arithmetic, JSON and key normalisation."""
