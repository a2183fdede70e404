"""Structured Streaming jobs over ledger and landings files.

Events can arrive years late and must still be counted, so no job drops late data with a watermark.
Deduplication uses Spark's state store, and results are persisted to tables that each micro-batch
updates exactly once. Results are independent of file order, batch boundaries and restarts.
"""
