"""Ledger jobs: validation, ingestion, change log merges and cash flow analysis."""
