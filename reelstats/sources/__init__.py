"""Schemas, readers and the table store."""

from reelstats.sources.schemas import SCHEMAS
from reelstats.sources.store import TableStore
from reelstats.sources.tables import Inputs, load_inputs, read_table

__all__ = ["SCHEMAS", "Inputs", "TableStore", "load_inputs", "read_table"]
