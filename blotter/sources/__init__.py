"""Readers and writers for sheet exports, archives, staging copies and tables."""
