"""Reading, validating and merging the packhouse tables."""

from packline.sources.tables import TABLES, Tables, read_table

__all__ = ["TABLES", "Tables", "read_table"]
