"""Catalog jobs: uploads, imports, search and maintenance."""
