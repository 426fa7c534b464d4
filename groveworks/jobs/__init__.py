"""Restartable batch jobs with explicit input and output paths."""
