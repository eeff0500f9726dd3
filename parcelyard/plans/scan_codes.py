"""Status codes for parcel tracking scans and settlement line outcomes."""

PICKED_UP = "PI"
RECEIVED = "RC"
AT_LAST_BRANCH = "AS"
OUT_FOR_DELIVERY = "ER"
RECIPIENT_ABSENT = "CA"
RETURNED = "DV"

# Tracking counts both codes as a delivery. Settlements pay only for `DELIVERED`.
DELIVERED = "DL"
DELIVERY_CODES = (DELIVERED, "EI")

# The parcel was out for delivery, but the address was not visited.
NOT_VISITED_CODES = ("NT", "ST")

# All possible outcomes of a delivery attempt.
OUTCOME_CODES = (*DELIVERY_CODES, RECIPIENT_ABSENT, *NOT_VISITED_CODES)
