"""Incremental maintenance of stored totals, panels, catalogs and code books."""
