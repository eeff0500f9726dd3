"""Calendars with business days, weeks and reporting periods."""
