"""Whole reporting runs: read input files, write one CSV file per report."""
