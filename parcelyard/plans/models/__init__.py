"""Planning models: late-delivery and unpaid-route risk, volume forecasts and parcel size classes."""
