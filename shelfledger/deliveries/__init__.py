"""Ingest CSV files delivered between loads (one table row per file), handling schema drift and malformed lines."""
