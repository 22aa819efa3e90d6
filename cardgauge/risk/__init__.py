"""Daily risk tables comparing authorisations with fraud by merchant, category and card prefix."""
