"""Readers with declared schemas for the landed topics, and the sinks."""
