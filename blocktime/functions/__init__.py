"""Column expressions for time conversion, strict parsing, JSON values and categorical encoding."""
