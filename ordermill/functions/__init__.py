"""Column expressions for JSON envelope parsing, string validation and UTC time arithmetic."""
