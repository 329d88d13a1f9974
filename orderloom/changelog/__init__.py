"""The order change log: validation, incremental loads and diagnostics."""
