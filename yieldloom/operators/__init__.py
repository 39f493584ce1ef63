"""Reusable DataFrame operators that handle data skew from a dominant tool, timestamp or value."""
