"""Streaming tables updated from the decision topic and the authorisation feed."""
