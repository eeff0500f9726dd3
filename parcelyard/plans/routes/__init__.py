"""Marketplace delivery routes, from raw reports to driver settlements."""
