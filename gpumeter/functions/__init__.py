"""Column formulas shared by batch and streaming jobs. All of them are built-in expressions."""
