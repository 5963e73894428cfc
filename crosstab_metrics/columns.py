"""Key columns of the master table. All keys are compared with null-safe equality."""

LABEL_COLUMNS = ("segment", "period", "type", "subtype")

# Identifies a time series: one source's amounts for one combination of labels.
SERIES_KEYS = ("source_id", *LABEL_COLUMNS)

# Identifies a cell: one series on one date.
CELL_KEYS = ("source_id", "date", *LABEL_COLUMNS)

# Identifies a file, which a source may deliver multiple times.
FILE_KEYS = ("source_id", "file_name")

# A fact with its position in the export it came from.
EXPORT_FACT_COLUMNS = (
    "export_id",
    "record_no",
    "col_no",
    "date",
    *LABEL_COLUMNS,
    "value",
)
