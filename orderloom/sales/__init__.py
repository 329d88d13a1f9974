"""Sales: load delivered files, extract a date range and report amounts in integer cents."""
