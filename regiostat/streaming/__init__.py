"""Incremental ingestion of registry lines with Structured Streaming."""

from regiostat.streaming.registry import (
    parse_registry_stream,
    parsed_registry_schema,
    read_parsed_registry,
    registry_line_stream,
)

__all__ = ["parse_registry_stream", "parsed_registry_schema", "read_parsed_registry", "registry_line_stream"]
