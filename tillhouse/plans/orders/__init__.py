"""Orders: requests, intake, history and line-level tables."""
