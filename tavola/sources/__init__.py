"""Sources and sinks: declared schemas, table readers and the job table store."""

from tavola.sources.schemas import ALL_TABLES, DELIVERY_TABLES, RESTAURANT_TABLES
from tavola.sources.store import TableStore
from tavola.sources.tables import Source, read_table, table_path

__all__ = ["ALL_TABLES", "DELIVERY_TABLES", "RESTAURANT_TABLES", "Source", "TableStore",
           "read_table", "table_path"]
