"""Lost-parcel claims and damaged-parcel tickets from the marketplace exports."""
