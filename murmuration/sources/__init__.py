"""Readers for the landed feed, the stored output tables and databases."""
