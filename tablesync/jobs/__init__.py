"""Batch jobs that modify tables. Each is safe to rerun after a failure at any point."""
