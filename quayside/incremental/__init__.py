"""Persisted tables that are updated incrementally by merging each batch instead of being rebuilt."""
