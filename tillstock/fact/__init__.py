"""The weekly fact: sales and stock metrics per fiscal week, store and product."""
