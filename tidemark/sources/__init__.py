"""Sources: raw-zone discovery, schema files and entity reads."""

from tidemark.sources.entity import entity_path, read_entity, reader_options
from tidemark.sources.listing import (
    SCHEMA_FOLDER,
    entity_inventory,
    file_listing,
    files_by_day,
    list_entities,
    slot_files,
    stale_files,
    with_entity,
)
from tidemark.sources.schemas import (
    DECLARED,
    FAILED,
    INFERRED,
    Resolution,
    SchemaFileError,
    parse_schema_text,
    resolve_schema,
    resolve_text,
    schema_file_path,
    schema_files,
    schema_resolution,
)

__all__ = [
    "DECLARED",
    "FAILED",
    "INFERRED",
    "SCHEMA_FOLDER",
    "Resolution",
    "SchemaFileError",
    "entity_inventory",
    "entity_path",
    "file_listing",
    "files_by_day",
    "list_entities",
    "parse_schema_text",
    "read_entity",
    "reader_options",
    "resolve_schema",
    "resolve_text",
    "schema_file_path",
    "schema_files",
    "schema_resolution",
    "slot_files",
    "stale_files",
    "with_entity",
]
