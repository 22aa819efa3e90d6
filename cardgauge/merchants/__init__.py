"""Merchant analytics: name plausibility scores, distinct card counts and amount baselines."""
