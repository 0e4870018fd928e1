"""Readers for the input tables, the landed-CSV parser and report writers."""
