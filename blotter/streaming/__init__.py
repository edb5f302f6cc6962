"""Structured Streaming versions of the loads over a landing folder of exports."""
