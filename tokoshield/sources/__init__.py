"""Readers for the operational tables and the order feed, and the table store."""
