"""Write, discover, profile and read CSV exports, resolving columns from each export's header.

An export is a single file, or a directory of part files that share the same header. The first line
is the header, and blank lines are skipped. Missing trailing fields are read as null.
"""

from __future__ import annotations

import csv
import hashlib
import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, field
from functools import cached_property, reduce
from itertools import starmap
from pathlib import PurePosixPath

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from twinarm.functions import csv_fields
from twinarm.functions.csv_fields import DEFAULT_FORMAT, CsvFormat
from twinarm.session import create_local_dataframe
from twinarm.sources.catalog import quoted
from twinarm.sources.files import Entry, Files, escape_glob

_CORRUPT_RECORD_COLUMN = "_irregular_record"
_EXTRA_FIELDS = "surplus"
_UNCLOSED_QUOTE = "unfinished"
_VIEWFS_PREFIX = "viewfs://"

# Using Unicode noncharacters as the delimiter and quote makes Spark's CSV reader return whole lines.
_NO_SEPARATOR = "\ufdd0\ufdef\ufdd1"
_NO_QUOTE = "\ufdd2"

# Commit markers, temporary directories and checksums that writers leave next to part files.
_MARKER_FILE_PATTERN = re.compile(
    r"_SUCCESS|_temporary|_(?:started|committed)_[0-9]+|\..*\.crc"
)


@dataclass(frozen=True)
class CsvExport:
    """The location and header of a CSV export.

    Attributes:
        location: The path Spark reads from. Same as `path`, unless the export has files Spark skips as hidden.
        header_line: The first line, or an empty string if it is blank.
        fingerprint: A hash that changes whenever one of the export's files changes.
        links: ViewFs links as (file name under `location`, target URI) pairs. Empty if read directly from `path`.
    """

    path: str
    location: str
    is_folder: bool
    header_line: str
    fingerprint: str
    links: tuple[tuple[str, str], ...] = ()

    @cached_property
    def header(self) -> tuple[str, ...]:
        """The raw header fields, before column name normalization."""
        return tuple(next(csv.reader([self.header_line])))

    def version(self, csv_format: CsvFormat) -> str:
        """Return a version hash of the export's fingerprint and the CSV format used to read it."""
        return hashlib.sha256(f"{self.fingerprint}{csv_format}".encode()).hexdigest()

    @property
    def is_read_as_folder(self) -> bool:
        return self.is_folder or bool(self.links)

    @property
    def columns(self) -> tuple[str, ...]:
        return tuple(map(csv_fields.column_name, self.header))


@dataclass
class ExportProfile:
    """The data profile of an export. Records with extra fields are counted separately and not profiled.

    Attributes:
        unfinished_lines: The number of lines with an unclosed quote, when multi-line fields are disabled.
        kinds: Value counts by inferred kind, keyed by column index.
    """

    export: CsvExport
    surplus_records: int = 0
    unfinished_lines: int = 0
    kinds: dict[int, Counter] = field(default_factory=lambda: defaultdict(Counter))

    @property
    def records(self) -> int:
        return self.kinds[0].total()

    def storage_types(
        self, declared_types: Iterable[tuple[str, str]] = ()
    ) -> list[tuple[str, str]]:
        """Return each column with its declared type, falling back to the type inferred from all of its values."""
        declared_types = dict(declared_types)
        return [
            (
                name,
                declared_types.get(name)
                or csv_fields.infer_storage_type(self.kinds[index]),
            )
            for index, name in enumerate(self.export.columns)
        ]

    def missing_problem(self, dtypes: Iterable[tuple[str, str]]) -> str | None:
        """Return an error message if any column in `dtypes` is missing from the export."""
        missing = [name for name, _ in dtypes if name not in self.export.columns]
        return f"missing columns: {', '.join(missing)}" if missing else None

    def header_problem(self) -> str | None:
        """Return an error message if the header is missing or has duplicate column names."""
        if not self.export.columns:
            return "no header"
        duplicates = sorted(
            name for name, count in Counter(self.export.columns).items() if count > 1
        )
        return f"clashing columns: {', '.join(duplicates)}" if duplicates else None

    def record_problem(self, dtypes: Iterable[tuple[str, str]]) -> str | None:
        """Return an error message if any record is malformed or has a value incompatible with `dtypes`."""
        if self.unfinished_lines:
            return f"{self.unfinished_lines} lines end inside quotes; allow multi-line fields to read them"
        if self.surplus_records:
            return f"{self.surplus_records} records have surplus fields"
        for name, data_type in dtypes:
            if name not in self.export.columns:
                continue
            compatible_kinds = csv_fields.COMPATIBLE_KINDS.get(
                data_type, {csv_fields.NULL}
            )
            kind_counts = self.kinds[self.export.columns.index(name)]
            if invalid_count := sum(
                count
                for kind, count in kind_counts.items()
                if kind not in compatible_kinds
            ):
                return f"{invalid_count} values of {name} do not fit {data_type}"
        return None

    def load_problem(self, dtypes: Sequence[tuple[str, str]]) -> str | None:
        """Return an error message if the export cannot be loaded into a table with the given `dtypes`."""
        unknown = sorted(set(self.export.columns).difference(dict(dtypes)))
        column_error = f"unknown columns: {', '.join(unknown)}" if unknown else None
        return self.header_problem() or column_error or self.record_problem(dtypes)


def column_types(schema: str) -> list[tuple[str, str]]:
    """Parse a DDL schema into (name, type) pairs in the format of `DataFrame.dtypes`."""
    return [
        (column.name, column.dataType.simpleString())
        for column in StructType.fromDDL(schema)
    ]


def table_name(path: str) -> str:
    """Derive a table name from the path's lowercased stem, replacing spaces and hyphens with underscores."""
    return PurePosixPath(path).stem.lower().translate(str.maketrans(" -", "__"))


def _parts(files: Files, entry: Entry) -> list[Entry]:
    if not entry.is_folder:
        return [entry]
    return [
        part
        for part in files.children(entry.path)
        if not _MARKER_FILE_PATTERN.fullmatch(part.name)
    ]


def list_export_candidates(files: Files, directory: str) -> Iterator[Entry]:
    """Recursively yield candidate exports, regardless of name: single files and directories of `part-` files."""
    for entry in files.children(directory):
        parts = _parts(files, entry)
        is_multipart = parts and all(
            part.name.startswith("part-") and not part.is_folder for part in parts
        )
        if is_multipart or not entry.is_folder:
            yield entry
        else:
            yield from list_export_candidates(files, entry.path)


def open_export(spark: SparkSession, entry: Entry) -> CsvExport:
    """Read an export's header, and alias its files if Spark would skip any of them as hidden.

    The aliases are Hadoop ViewFs links, so tasks read the files in place and nothing is copied.
    """
    files = Files(spark)
    location = entry.path
    links = ()
    parts = _parts(files, entry)
    if any(part.is_hidden for part in parts):
        suffixes = [
            PurePosixPath(part.name.removesuffix("._COPYING_")).suffix for part in parts
        ]
        links = tuple(
            (f"part-{index}{suffixes[index]}", files.uri(part.path))
            for index, part in enumerate(parts)
        )
        # Hadoop caches ViewFs instances by name, so each set of links needs a unique mount table name.
        location = f"{_VIEWFS_PREFIX}{hashlib.sha256(repr(links).encode()).hexdigest()}"
    line = next((files.first_line(part.path) for part in parts if part.size), "")
    fingerprint = hashlib.sha256(repr(parts).encode()).hexdigest()
    return CsvExport(
        entry.path,
        location,
        entry.is_folder,
        line if line.strip() else "",
        fingerprint,
        links,
    )


def write_export(df: DataFrame, path: str) -> None:
    """Write a flat DataFrame to a new directory of CSV part files, with headers, that round-trip in multi-line mode.

    Fields with a comma, quote or line break are quoted, embedded quotes are doubled, and backslashes are literal.
    Nulls and empty strings are both written as an empty field, which is quoted if the line would otherwise be blank.
    """
    empty_value = '""' if len(df.columns) == 1 else ""
    df.write.options(
        timestampNTZFormat="yyyy-MM-dd HH:mm:ss.SSSSSS", quoteAll=bool(empty_value)
    ).csv(
        path,
        header=True,
        escape='"',
        emptyValue=empty_value,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        lineSep="\n",
    )


def _group_compatible_exports(
    exports: Iterable[CsvExport],
) -> Iterable[list[CsvExport]]:
    """Group exports that can be read in a single scan, skipping those without a header."""
    groups = defaultdict(list)
    for export in exports:
        if export.header:
            groups[export.header_line, export.is_read_as_folder].append(export)
    return groups.values()


def _export_uri(is_folder: bool) -> Column:
    uri = F.col("_metadata.file_path")
    return (
        F.left(uri, F.length(uri) - F.length("_metadata.file_name") - 1)
        if is_folder
        else uri
    ).alias("export_uri")


def _resolve_read_paths(
    exports: Iterable[CsvExport],
) -> tuple[list[str], dict[str, str]]:
    """Return the exports' input paths and the reader options that mount their ViewFs links."""
    paths, mounts = [], {}
    for export in exports:
        paths += [f"{export.location}/{name}" for name, _ in export.links] or [
            export.location
        ]
        mount_table = export.location.removeprefix(_VIEWFS_PREFIX)
        mounts |= {
            f"fs.viewfs.mounttable.{mount_table}.link./{name}": uri
            for name, uri in export.links
        }
    return paths, mounts


def _read_fields(
    spark: SparkSession,
    exports: Sequence[CsvExport],
    header: Sequence[str],
    **options: str | bool,
) -> tuple[DataFrame, list[Column]]:
    """Read exports that share `header` with Spark's CSV reader, returning the DataFrame and a column per field."""
    # When the schema uses the header's names, Spark also validates the header of every part file.
    is_valid_header = len(
        {name.lower() for name in header} - {"", "_metadata", _CORRUPT_RECORD_COLUMN}
    ) == len(header)
    names = (
        header
        if is_valid_header
        else [f"field_{index}" for index in range(len(header))]
    )
    paths, mounts = _resolve_read_paths(exports)
    records_df = spark.read.options(columnPruning=False, **mounts, **options).csv(
        [escape_glob(path) for path in paths],
        schema=StructType(
            [
                StructField(name, StringType())
                for name in (*names, _CORRUPT_RECORD_COLUMN)
            ]
        ),
        header=True,
        enforceSchema=not is_valid_header,
        columnNameOfCorruptRecord=_CORRUPT_RECORD_COLUMN,
    )
    return records_df, [F.col(quoted(name)) for name in names]


def _scan(
    spark: SparkSession, exports: Sequence[CsvExport], csv_format: CsvFormat
) -> DataFrame:
    """Scan exports that share a header, returning each record's `export_uri`, `fields` and parse error (`fault`)."""
    first_export = exports[0]
    num_cols = len(exports[0].header)
    if csv_format.multi_line:
        # If unset, charToEscapeQuoteEscaping defaults to NUL, so the reader would drop NUL characters.
        quote_options = {"escape": '"', "charToEscapeQuoteEscaping": '"'}
        records_df, fields = _read_fields(
            spark, exports, first_export.header, multiLine=True, **quote_options
        )
        # Spark keeps the raw text of a corrupt record, but does not report whether it is too long, too short or blank.
        corrupt = F.col(_CORRUPT_RECORD_COLUMN)
        error = F.when(
            corrupt.isNotNull() & (F.size(csv_fields.split_fields(corrupt)) > num_cols),
            _EXTRA_FIELDS,
        )
        fields = F.when(
            corrupt.isNull() | ~csv_fields.is_blank(corrupt), F.array(*fields)
        )
        return records_df.select(
            _export_uri(first_export.is_read_as_folder),
            fields.alias("fields"),
            error.alias("fault"),
        )

    lines_df, (line,) = _read_fields(
        spark, exports, [first_export.header_line], sep=_NO_SEPARATOR, quote=_NO_QUOTE
    )
    split_df = lines_df.select(
        _export_uri(first_export.is_read_as_folder), line, csv_fields.split_fields(line)
    )
    error = F.when(csv_fields.ends_inside_quotes(F.col("line")), _UNCLOSED_QUOTE).when(
        F.size("fields") > num_cols, _EXTRA_FIELDS
    )
    return split_df.toDF("export_uri", "line", "fields").select(
        "export_uri", "fields", error.alias("fault")
    )


def _unquoted_field_at(index: int, csv_format: CsvFormat) -> Column:
    """Return the unquoted element of `fields` at `index`, or null if the record has too few fields."""
    raw_value = F.get("fields", index)
    return raw_value if csv_format.multi_line else csv_fields.unquoted(raw_value)


def _export_path(exports: Iterable[CsvExport]) -> Column:
    """Map `export_uri` back to the export's original path."""
    location = F.url_decode(F.replace("export_uri", F.lit("+"), F.lit("%2B")))
    linked_paths = (
        F.when(location == export.location, export.path)
        for export in exports
        if export.links
    )
    return F.coalesce(*linked_paths, location)


def profile_exports(
    spark: SparkSession,
    exports: Sequence[CsvExport],
    csv_format: CsvFormat = DEFAULT_FORMAT,
) -> list[ExportProfile]:
    """Profile every value of the exports in one single-pass job. Only per-column counts are collected to the driver."""

    def explode_cells(group_no: int, group: list[CsvExport]) -> DataFrame:
        raw_values = F.array(
            *(
                _unquoted_field_at(index, csv_format)
                for index in range(len(group[0].header))
            )
        )
        cells = F.posexplode(F.when(F.isnotnull("fields"), raw_values)).alias(
            "place", "value"
        )
        # URIs are much longer than most values, so include them only when the group has multiple exports.
        uri = F.col("export_uri") if len(group) > 1 else F.lit("").alias("export_uri")
        return _scan(spark, group, csv_format).select(
            F.lit(group_no).alias("group_no"), uri, "fault", cells
        )

    profiles = {export.path: ExportProfile(export) for export in exports}
    unique_exports = [profile.export for profile in profiles.values()]
    if groups := list(_group_compatible_exports(unique_exports)):
        kind = F.coalesce(
            "fault", csv_fields.infer_value_kind(F.col("value"), csv_format)
        ).alias("kind")
        cells_df = reduce(DataFrame.union, starmap(explode_cells, enumerate(groups)))
        counts_df = cells_df.groupBy("group_no", "export_uri", "place", kind).count()
        path_counts_df = counts_df.select(
            "group_no", _export_path(unique_exports), "place", "kind", "count"
        )
        for group_no, export_path, index, kind_name, count in path_counts_df.collect():
            path = export_path or groups[group_no][0].path
            if kind_name == _EXTRA_FIELDS:
                profiles[path].surplus_records = count
            elif kind_name == _UNCLOSED_QUOTE:
                profiles[path].unfinished_lines = count
            else:
                profiles[path].kinds[index][kind_name] = count
    return [profiles[export.path] for export in exports]


def infer_schemas(
    spark: SparkSession, directory: str, csv_format: CsvFormat = DEFAULT_FORMAT
) -> DataFrame:
    """Return the inferred type, record count and null count for each column of every export under `directory`."""
    exports = [
        open_export(spark, entry)
        for entry in list_export_candidates(Files(spark), directory)
    ]
    rows = [
        (
            profile.export.path,
            index + 1,
            name,
            data_type,
            profile.records,
            profile.kinds[index][csv_fields.NULL],
        )
        for profile in profile_exports(spark, exports, csv_format)
        for index, (name, data_type) in enumerate(profile.storage_types())
    ]
    schema = "file_path string, position int, column_name string, column_type string, records bigint, null_count bigint"
    return create_local_dataframe(spark, rows, schema)


def read_exports(
    spark: SparkSession,
    exports: Sequence[CsvExport],
    dtypes: Sequence[tuple[str, str]],
    csv_format: CsvFormat = DEFAULT_FORMAT,
    *,
    path_column: str | None = None,
) -> DataFrame:
    """Read exports with the given `dtypes`, resolving columns by name from each export's header.

    Missing columns are null, and duplicate columns use the first occurrence. Values incompatible with their
    type become null, and records with extra fields or an unclosed quote are dropped; use `profile_exports`
    to detect both beforehand. If `path_column` is set, the export's path is added as a column with that name.
    """

    def read_group(group: list[CsvExport]) -> DataFrame:
        header = group[0].columns
        raw_values = [
            (
                _unquoted_field_at(header.index(name), csv_format)
                if name in header
                else F.lit(None)
            )
            for name, _ in dtypes
        ]
        parsed_cols = [
            (
                csv_fields.parse_field(
                    F.col(f"text_{index}"), data_type, csv_format
                ).alias(name)
                if name in header
                else F.lit(None).cast(data_type).alias(name)
            )
            for index, (name, data_type) in enumerate(dtypes)
        ]
        path_cols = [_export_path(group).alias(path_column)] if path_column else []
        # Using explode instead of a filter splits each line only once. It also prevents the fields from being pruned
        # when a caller only counts rows, since Spark rejects scans that read only the corrupt record column.
        valid_fields = F.explode(
            F.when(F.isnull("fault") & F.isnotnull("fields"), F.array("fields"))
        ).alias("fields")
        return (
            _scan(spark, group, csv_format)
            .select("export_uri", valid_fields)
            .select(
                "export_uri",
                *(
                    raw_value.alias(f"text_{index}")
                    for index, raw_value in enumerate(raw_values)
                ),
            )
            .select(*path_cols, *parsed_cols)
        )

    output_dtypes = [(path_column, "string"), *dtypes] if path_column else dtypes
    empty_df = spark.range(0).select(
        *(F.lit(None).cast(data_type).alias(name) for name, data_type in output_dtypes)
    )
    return reduce(
        DataFrame.union,
        map(read_group, _group_compatible_exports(exports)),
        empty_df.limit(0),
    )


def read_csv(
    spark: SparkSession,
    paths: Iterable[str],
    schema: str,
    csv_format: CsvFormat = DEFAULT_FORMAT,
    *,
    path_column: str | None = None,
) -> DataFrame:
    """Read the exports at `paths` with a DDL schema, ignoring missing paths. See `read_exports`."""
    exports = [
        open_export(spark, entry) for entry in map(Files(spark).find, paths) if entry
    ]
    return read_exports(
        spark, exports, column_types(schema), csv_format, path_column=path_column
    )
