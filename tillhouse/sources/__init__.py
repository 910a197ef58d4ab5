"""Readers and writers for snapshots, databases, feed files, JSON documents and scratch space."""
