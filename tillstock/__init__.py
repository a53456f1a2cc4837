"""Sales and stock analytics for a retail chain, built on Spark."""
