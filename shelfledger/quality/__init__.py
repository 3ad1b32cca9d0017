"""Data quality: extract profiling, audits of data dropped by cleaning, and gold-to-sales reconciliation."""
