"""Declared schemas, table readers, response parsers, warehouse and file sinks."""

from leadloom.sources.schemas import (
    COMPANY_COLUMNS,
    CONTACT_COLUMNS,
    EXPORT_COLUMNS,
    POST_COLUMNS,
    TABLE_SCHEMAS,
)
from leadloom.sources.tables import read_table, scratch_dir

__all__ = [
    "COMPANY_COLUMNS",
    "CONTACT_COLUMNS",
    "EXPORT_COLUMNS",
    "POST_COLUMNS",
    "TABLE_SCHEMAS",
    "read_table",
    "scratch_dir",
]
