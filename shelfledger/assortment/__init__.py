"""Assortment analytics: ABC classification, product families, delisting impact and recommendations."""
