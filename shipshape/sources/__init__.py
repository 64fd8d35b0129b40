"""Reading the raw extracts: declared schemas, checked reads, current rows."""

from shipshape.sources.schemas import (EXTRACT_SCHEMAS, SCHEMA_OF_TABLE,
                                       VERSIONED_TABLES, key_column)
from shipshape.sources.extracts import (SchemaMismatch, Sources, current_rows,
                                        latest_per_key, read_extract)

__all__ = [
    "EXTRACT_SCHEMAS", "SCHEMA_OF_TABLE", "VERSIONED_TABLES", "key_column",
    "SchemaMismatch", "Sources", "current_rows", "latest_per_key", "read_extract",
]
