"""Readers for input tables, metric exports and report orders."""
