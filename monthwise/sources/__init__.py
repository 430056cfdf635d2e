"""Reading input tables and writing results under run labels."""

from monthwise.sources.tables import read_table, bind_columns, read_sales_csv
from monthwise.sources.keyed import KeyedTable
from monthwise.sources.sinks import write_csv, write_run, write_table, read_run, run_path

__all__ = ["read_table", "bind_columns", "read_sales_csv", "KeyedTable", "write_csv", "write_run", "write_table", "read_run", "run_path"]
