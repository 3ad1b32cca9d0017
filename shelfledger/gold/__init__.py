"""The gold layer: the cost and profit of every sale, and the ten dashboard tables."""
