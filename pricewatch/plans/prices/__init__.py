"""Retail prices: loading, the soft-delete price table and reports on it."""
