"""Readers for folders of workbooks and CSV extracts, and for tables of raw rows."""
