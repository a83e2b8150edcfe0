"""Property data: buildings, leases and staff occupancy."""
