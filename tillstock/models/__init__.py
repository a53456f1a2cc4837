"""Forecasting, risk, planning and diagnostic models trained on the data feeds."""
