"""Customer analytics: value, retention and identity resolution."""
