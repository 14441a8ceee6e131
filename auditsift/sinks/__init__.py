"""Writers for partitioned tables, CSV reports and log archives."""
