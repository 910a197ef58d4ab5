"""Store-wide operations: snapshots, refreshes and consistency audits."""
