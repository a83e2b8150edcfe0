"""Reports and controls over the general ledger and its segment dimensions."""
