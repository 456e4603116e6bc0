"""Cohort definition, decoding and study design reports."""
