"""I/O for exported tables, request files, manually maintained reference data and the warehouse."""
