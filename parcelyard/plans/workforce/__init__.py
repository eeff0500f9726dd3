"""Contract driver master data, attendance and performance."""
