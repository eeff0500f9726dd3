"""Trip settlements for contract carriers and the resulting cost per parcel."""
