"""Batch jobs that read and write stored tables and record their results in the run log."""
