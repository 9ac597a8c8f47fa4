"""Readers of the warehouse tables and of landed spreadsheet rows."""
