"""Readers and writers for input tables, file directories, logs, the ledger and the table store."""
