"""Readers and writers for the ledger: Parquet/CSV scans, typed loads and table publishing."""
