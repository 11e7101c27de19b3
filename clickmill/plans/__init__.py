"""Whole jobs built from the operators: the load and the reports over its tables."""
