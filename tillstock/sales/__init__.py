"""Dashboard feeds on revenue, margin and receipts."""
