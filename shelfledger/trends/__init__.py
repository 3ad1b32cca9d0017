"""Sales trends. Sales are pre-aggregated by day or month, so window sizes are bounded by the number of periods."""
