"""estatefold streaming."""
