"""Parcel delivery SLA compliance."""
