"""Column expressions shared by the plans: text parsing, match outcomes and arithmetic."""
