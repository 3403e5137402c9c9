"""Reports and control checks on the ledger and staging table. All amounts use exact decimals."""
