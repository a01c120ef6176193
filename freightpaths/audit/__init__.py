"""Audit reports that validate a run's inputs and outputs and compare them with earlier runs."""
