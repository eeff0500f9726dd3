"""Network domain: shipment volume, parcel measurements, line hauls and scans."""
