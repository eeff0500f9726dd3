"""Pipelines organized by business domain.

Each domain has modules of pure `DataFrame -> DataFrame` transformations, a `jobs` module with the entry points that
connect them to extracts and tables, and a `sql` module with equivalent reference queries for the tests.

An entry point takes a session and `source_dir`: a directory of extracts, a warehouse they were ingested into, or a list
of such directories to search in order. If it also takes `warehouse_dir`, it publishes tables there and returns rows
read back from them. Otherwise, it is a report that returns its rows and publishes nothing.
"""
