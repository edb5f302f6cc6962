"""Whole jobs built from the operators: loads, audits, analytics and models."""
