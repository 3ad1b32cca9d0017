"""Price list history and its impact on costs and profit."""
