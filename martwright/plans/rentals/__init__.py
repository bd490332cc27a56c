"""Rental listings modeled as a property graph."""
