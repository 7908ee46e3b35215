"""Readers for the warehouse tables, the raw order feed and CSV exports."""
