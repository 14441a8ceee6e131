"""Identity graph analysis: role chains, user creation lineage and shared source IPs."""
