"""Pipelines for a collection of semi-structured food product documents."""
