"""Writers for files, partitioned tables, catalog databases and SQL serving databases."""
