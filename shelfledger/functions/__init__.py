"""Column expressions for parsing, exact monetary arithmetic, column names and dates, using Spark built-ins."""
