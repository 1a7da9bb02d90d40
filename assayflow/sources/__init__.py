"""CSV and Parquet sources and sinks."""

from assayflow.sources.files import (
    load_dataset,
    load_ragged_csv,
    read_table,
    scan_csv,
    scan_csv_records,
    scan_parquet,
    sink_csv,
    sink_parquet,
    sink_reject_set,
)

__all__ = ["load_dataset", "load_ragged_csv", "read_table", "scan_csv", "scan_csv_records", "scan_parquet", "sink_csv", "sink_parquet",
           "sink_reject_set"]
