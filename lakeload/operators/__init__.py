"""DataFrame operators: transforms, keys, checks, reconciliation, analytics."""
