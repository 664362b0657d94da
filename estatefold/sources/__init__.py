"""estatefold sources."""
