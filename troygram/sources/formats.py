"""Reader and writer options for lossless round trips in each file format."""

from typing import Literal

FileFormat = Literal["parquet", "csv", "json"]

_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"

_CSV = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

WRITE_OPTIONS: dict[FileFormat, dict[str, str]] = {
    "parquet": {"compression": "zstd"},
    # Multiline CSV files cannot be split across tasks, so cap their size.
    "csv": {
        **_CSV,
        "timestampNTZFormat": _TIMESTAMP_FORMAT,
        "maxRecordsPerFile": "2000000",
    },
    "json": {"timestampNTZFormat": _TIMESTAMP_FORMAT},
}

READ_OPTIONS: dict[FileFormat, dict[str, str]] = {
    "parquet": {},
    # An unquoted empty field is always null. A custom nullValue preserves "" as an empty string.
    "csv": {**_CSV, "multiLine": "true", "nullValue": "\0", "mode": "FAILFAST"},
    "json": {"mode": "FAILFAST"},
}
