"""Column expressions for quantities, exact sums and UTC calendar arithmetic."""
