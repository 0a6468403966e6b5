"""Readers and writers for input tables, folders of CSV returns, the table store and CSV exports."""
