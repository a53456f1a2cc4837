"""Product history, market basket, pricing and substitution analyses."""
