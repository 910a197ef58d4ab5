"""Sales reports by product, category and period."""
