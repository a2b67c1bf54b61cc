"""Reports for finance and sales: registers, journals, balances, item rankings and returns."""
