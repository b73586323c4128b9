"""Writers for files, quarantined rows and partitioned tables."""
