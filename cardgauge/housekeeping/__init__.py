"""Data retention and cleanup for the warehouse."""
