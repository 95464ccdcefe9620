"""Readers of the job inputs and the versioned store the jobs write their tables to."""
