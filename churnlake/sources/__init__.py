"""Readers for the delivered tables and writers for the layer tables."""

from churnlake.sources.catalog import Lakehouse
from churnlake.sources.extracts import (
    conform,
    read_extracts,
    read_state_zones,
    read_status_events,
    read_table,
)

__all__ = [
    "Lakehouse",
    "conform",
    "read_extracts",
    "read_state_zones",
    "read_status_events",
    "read_table",
]
