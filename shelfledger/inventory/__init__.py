"""Inventory analytics: turnover, shrinkage, stockouts and valuation.

Jobs that report by product exclude rows with an incomplete product key.
"""
