"""Psychometric tables: norms, standard scores, reliability and change over attempts."""
