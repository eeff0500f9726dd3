"""Fleet entities (trucks, trailers, drivers and carriers) and their document compliance."""
