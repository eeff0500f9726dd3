"""Reconciliation of shipper invoices against the parcels carried and their costs."""
