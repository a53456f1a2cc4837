"""Batch jobs that unload the warehouse, publish the fact table and update stored tables."""
