"""Data sources and sinks: the source feed, stored tables and scratch space."""
