"""estatefold operators."""
