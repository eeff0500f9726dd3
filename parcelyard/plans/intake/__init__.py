"""Ingestion and data quality reporting for manually maintained spreadsheets and master lists."""
