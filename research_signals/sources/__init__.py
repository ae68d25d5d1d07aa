"""Sources: landed API responses (Atom feeds and repository search JSON) and
the Parquet tables built from them."""
