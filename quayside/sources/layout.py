"""Map the fields of delimited records to columns by header name."""

from __future__ import annotations

import re
import unicodedata
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from itertools import chain, count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    arrays_zip,
    col,
    explode,
    expr,
    format_string,
    isnull,
    lit,
    raise_error,
    struct,
    to_json,
    when,
)

from quayside.functions.delimited import split_fields
from quayside.functions.values import present
from quayside.schemas import DATASETS, DURATIONS, INGESTION_COLUMNS, Dataset
from quayside.sources.archives import explode_records
from quayside.sources.tables import cast_columns

OVERFLOW_COLUMN = "other_columns"

# A record's parse error, if any, as a struct of problem, path, record_no and raw_value.
ERROR_COLUMN = "_fault"
LONG_RECORD = "long_record"
BAD_WEIGHT = "bad_weight"
BAD_DURATION = "bad_duration"

# Common undeclared headers that get a stable column name regardless of the other headers.
_KNOWN_EXTRA_COLUMNS = {"Revisão": "revisao"}

# Column names that the loads rely on, which undeclared headers must not collide with.
_RESERVED_COLUMNS = {
    *INGESTION_COLUMNS,
    *_KNOWN_EXTRA_COLUMNS.values(),
    *(
        column.name
        for dataset in DATASETS
        for column in dataset.fields
        if column.required
    ),
    *(
        "feed_id",
        "file_id",
        "record_no",
        "row_index",
        "run",
        "batch",
        "load_id",
        OVERFLOW_COLUMN,
    ),
    *(
        "berthing_seq",
        "times_seq",
        "cargo_seq",
        "item_codes",
        "item_weight",
        "peso_liquido",
    ),
}


def _normalise_column_name(header: str, used_names: set[str]) -> str:
    """Convert a header to an unused lower-case ASCII name: ``Posição`` becomes ``posicao``."""
    ascii_header = (
        unicodedata.normalize("NFKD", header).encode("ascii", "ignore").decode().lower()
    )
    base_name = re.sub(r"[^a-z0-9]+", "_", ascii_header).strip("_") or "unnamed"
    candidates = chain([base_name], (f"{base_name}_{suffix}" for suffix in count(2)))
    return next(
        name
        for name in candidates
        if name not in used_names and not name.endswith(("_x", "_y"))
    )


@dataclass(frozen=True)
class Layout:
    """A dataset's mapping from header to column name across a set of files."""

    dataset: Dataset
    columns: dict[str, str]
    overflows: bool = False
    published: Mapping[int, set[str]] = field(default_factory=dict)
    """The headers found in each source year's files."""

    @classmethod
    def of(cls, dataset: Dataset, headers: Sequence[str]) -> Layout:
        """Build a layout of the declared columns followed by any undeclared ``headers``."""
        columns = {column.header: column.name for column in dataset.fields}
        used_names = _RESERVED_COLUMNS.union(columns.values())
        for header in headers:
            if header not in columns:
                columns[header] = _KNOWN_EXTRA_COLUMNS.get(
                    header
                ) or _normalise_column_name(header, used_names)
                used_names.add(columns[header])
        return cls(dataset, columns)

    @classmethod
    def fixed(cls, dataset: Dataset) -> Layout:
        """Build a fixed-schema layout: the declared columns plus one JSON column for all others."""
        return replace(cls.of(dataset, []), overflows=True)

    def parse(self, blocks: DataFrame, keep: Sequence[Column | str]) -> DataFrame:
        """Parse data records into typed columns and ``ERROR_COLUMN``, null-padding short records."""
        indexed_blocks = blocks.withColumns(
            {"_names": split_fields(col("header")), "_wanted": lit(list(self.columns))}
        ).selectExpr(
            "*",
            "size(_names) AS _width",
            "transform(_wanted, name -> int(array_position(_names, name)) - 1) AS _places",
            "size(array_except(_names, _wanted)) > 0 AS _has_more",
        )
        records = explode_records(indexed_blocks).where("record_no > 0")
        # Wrap the split in a generator so downstream filters do not re-evaluate it.
        split_df = records.withColumn(
            "_fields", explode(array(split_fields(col("record"))))
        )
        field_exprs = {
            name: expr(f"get(_fields, _places[{index}]) AS `{name}`")
            for index, name in enumerate(self.columns.values())
        }
        if self.overflows:
            pairs = arrays_zip(
                col("_names").alias("header"), col("_fields").alias("value")
            )
            unmapped_pairs = F.filter(
                pairs, lambda _, index: ~array_contains("_places", index)
            )
            overflow = when(col("_has_more"), to_json(unmapped_pairs))
            field_exprs[OVERFLOW_COLUMN] = overflow.alias(OVERFLOW_COLUMN)
        long_record = expr("if(size(_fields) > _width, record, NULL) AS too_long")
        raw = struct(
            "path",
            "record_no",
            long_record,
            *map(field_exprs.get, self.dataset.measures),
        )
        typed_df = cast_columns(
            split_df.select(*keep, *field_exprs.values(), raw.alias(ERROR_COLUMN)),
            self.dataset,
        )
        return typed_df.withColumn(ERROR_COLUMN, self._fault(col(ERROR_COLUMN)))

    def _fault(self, raw: Column) -> Column:
        def build_error(error_type: str, raw_value: Column) -> Column:
            error_fields = {
                "problem": lit(error_type),
                "path": raw.path,
                "record_no": raw.record_no,
            }
            return struct(
                *map(Column.alias, error_fields.values(), error_fields),
                raw_value.alias("raw_value"),
            )

        measure_error_type = BAD_DURATION if self.dataset == DURATIONS else BAD_WEIGHT
        error = when(raw.too_long.isNotNull(), build_error(LONG_RECORD, raw.too_long))
        for name in self.dataset.measures:
            is_malformed = isnull(name) & present(raw[name]).isNotNull()
            error = error.when(is_malformed, build_error(measure_error_type, raw[name]))
        return error


def filter_loadable_records(records: DataFrame, fail: bool = False) -> DataFrame:
    """Drop records with too many fields to map to columns, or raise on them if ``fail`` is set."""
    error = col(ERROR_COLUMN)
    error_message = format_string(
        "record %d of %s has too many fields", error.record_no, error.path
    )
    on_long_record = raise_error(error_message).isNull() if fail else False
    return records.where(
        when(error.problem == LONG_RECORD, on_long_record).otherwise(True)
    ).drop(ERROR_COLUMN)


def infer_layouts(files: DataFrame) -> dict[Dataset, Layout]:
    """Infer each dataset's layout from the files' ``dataset``, ``source_year`` and ``header``.

    Only each year's distinct column names are collected to the driver, to build the schemas.
    """
    headers_df = files.select(
        "dataset", "source_year", explode(split_fields(col("header")))
    )
    headers_by_dataset = defaultdict(lambda: defaultdict(set))
    for dataset, year, header in headers_df.distinct().collect():
        headers_by_dataset[dataset][year].add(header)

    def build_layout(
        dataset: Dataset, headers_by_year: Mapping[int, set[str]]
    ) -> Layout:
        headers = sorted(set().union(*headers_by_year.values()))
        return replace(Layout.of(dataset, headers), published=headers_by_year)

    return {
        dataset: build_layout(dataset, dict(headers_by_dataset[dataset.name]))
        for dataset in DATASETS
    }
