"""Column expressions for the row-level rules shared by batch and streaming jobs."""
