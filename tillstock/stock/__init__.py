"""Inventory analytics: availability, stock cover, valuation and stock movements."""
