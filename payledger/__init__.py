"""Accounts-payable data jobs on Spark: extracts, invoice intake, ledger import and controls."""
