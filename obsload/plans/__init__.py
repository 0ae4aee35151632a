"""Whole jobs built from the operators: cleaning, backfills, reports and target loads."""
