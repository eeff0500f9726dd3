"""Readers for extracts, sheets, workbooks and databases, and writers for the warehouse."""
