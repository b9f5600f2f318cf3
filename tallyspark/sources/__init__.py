"""Source tables: declared schemas, loaders and result writers."""
from .schemas import SOURCE_SCHEMAS, SOURCE_TABLES
from .tables import (
    SchemaMismatch,
    Tables,
    conform,
    load_sources,
    load_table,
    read_as_text,
    read_json,
    source_load_summary,
    write_result,
)

__all__ = [
    "SOURCE_SCHEMAS",
    "SOURCE_TABLES",
    "SchemaMismatch",
    "Tables",
    "conform",
    "load_sources",
    "load_table",
    "read_as_text",
    "read_json",
    "source_load_summary",
    "write_result",
]
