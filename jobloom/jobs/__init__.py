"""Batch jobs that update the warehouse: each reads its inputs, publishes new table versions and reports results."""
