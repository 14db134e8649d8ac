"""Reusable column expressions for scalar and aggregate business rules."""
