"""Column-level helpers: parsing, guarded rolling aggregates and EMA scans."""
