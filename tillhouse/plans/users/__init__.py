"""User accounts: registration, deletion and detection of unauthorized access."""
