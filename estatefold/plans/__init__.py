"""estatefold plans."""
