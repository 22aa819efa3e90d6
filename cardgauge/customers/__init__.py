"""Cardholder attributes: loss history and spending profiles."""
