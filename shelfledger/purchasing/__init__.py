"""Purchase order, invoice and vendor analysis."""
