"""Column-level functions: grid cells, calendar fields, text tokens and point-in-polygon tests."""
