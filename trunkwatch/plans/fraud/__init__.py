"""Fraud pattern detection for individual phone numbers and groups of numbers."""
