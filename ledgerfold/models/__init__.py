"""Models trained on the ledger to detect data entry errors, predict orphan legs and segment accounts."""
