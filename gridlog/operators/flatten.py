"""Reshaping nested meter readings: time split, struct flattening, schema conformance.

Each step is one ``select`` so the plan stays a single projection over the
scan (no shuffle), and each checks its column list the way the flat table's
consumers rely on it.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridlog.functions import utc_date_text, utc_time_text


class SchemaMismatch(ValueError):
    """A DataFrame's columns are not the expected ones."""


def split_date_time(df: DataFrame, column: str = "time", date_column: str = "date") -> DataFrame:
    """Replaces epoch ``column`` by its UTC 'HH:mm:ss' text in place and appends 'yyyy-MM-dd' as ``date_column``."""
    if date_column in df.columns:
        raise SchemaMismatch(f"column '{date_column}' already exists")
    cols = [utc_time_text(column).alias(column) if c == column else F.col(c) for c in df.columns]
    return df.select(*cols, utc_date_text(column).alias(date_column))


def flatten_struct(df: DataFrame, parent: str, names: Mapping[str, str] | None = None) -> DataFrame:
    """Lifts the fields of struct ``parent`` into top-level columns appended at the end; drops the parent.

    Without ``names`` a field ``f`` becomes ``<parent>_<f>``; with it, each
    field maps to the given name (fields not listed are still lifted with the
    prefix rule). A NULL struct gives NULLs. An output name that already
    exists is an error naming it.
    """
    dtype = df.schema[parent].dataType
    if not isinstance(dtype, T.StructType):
        raise SchemaMismatch(f"column '{parent}' is not a struct")
    names = dict(names or {})
    keep = [c for c in df.columns if c != parent]
    lifted = []
    for field in dtype.fieldNames():
        out = names.get(field, f"{parent}_{field}")
        if out in keep or out in [n for _, n in lifted]:
            raise SchemaMismatch(f"column '{out}' already exists")
        lifted.append((field, out))
    return df.select(*keep, *[F.col(parent).getField(f).alias(o) for f, o in lifted])


def assert_columns(df: DataFrame, expected: Sequence[str]) -> DataFrame:
    """Raises if ``df``'s column names, in order, differ from ``expected``; returns ``df``."""
    if list(df.columns) != list(expected):
        raise SchemaMismatch(f"expected columns {list(expected)}, got {df.columns}")
    return df


def conform(df: DataFrame, target: Sequence[tuple[str, str]], renames: Mapping[str, str] | None = None) -> DataFrame:
    """Renames, casts and orders columns to ``target`` = [(name, spark type), ...].

    ``renames`` maps source names to target names. A target column with no
    source is an error naming that column; casts use ``try_cast`` so a value
    that does not fit becomes NULL rather than failing the job.
    """
    renames = dict(renames or {})
    source_of = {renames.get(c, c): c for c in df.columns}
    missing = [name for name, _ in target if name not in source_of]
    if missing:
        raise SchemaMismatch(f"target column '{missing[0]}' has no source column")
    out = df.select(*[F.col(source_of[name]).try_cast(dtype).alias(name) for name, dtype in target])
    expected = T.StructType([T.StructField(n, T._parse_datatype_string(t)) for n, t in target])
    got = [(f.name, f.dataType) for f in out.schema.fields]
    if got != [(f.name, f.dataType) for f in expected.fields]:
        raise SchemaMismatch(f"conformed schema {got} differs from target")
    return out


# Column lists of the flat meter table after each step.
FLAT_AFTER_GLOBAL = ("meter_id", "Voltage", "submetering", "time", "date",
                     "global_active_power", "global_intensity", "global_reactive_power")
FLAT_METER_COLUMNS = ("meter_id", "Voltage", "time", "date",
                      "global_active_power", "global_intensity", "global_reactive_power",
                      "submetering_1", "submetering_2", "submetering_3")

# Sub-meter fields and the flat names they take.
SUBMETER_NAMES = {"submeter_1": "submetering_1", "submeter_2": "submetering_2", "submeter_3": "submetering_3"}

# The described target schema of the meter table: names, order and types.
METER_TARGET = (
    ("meter_id", "bigint"),
    ("date", "string"),
    ("time", "string"),
    ("global_active_power", "double"),
    ("global_reactive_power", "double"),
    ("voltage", "double"),
    ("global_intensity", "double"),
    ("sub_metering_1", "double"),
    ("sub_metering_2", "double"),
    ("sub_metering_3", "double"),
)
# Flat names that change on the way to the target schema.
METER_TARGET_RENAMES = {
    "Voltage": "voltage",
    "submetering_1": "sub_metering_1",
    "submetering_2": "sub_metering_2",
    "submetering_3": "sub_metering_3",
}


def flatten_meter(readings: DataFrame) -> DataFrame:
    """Nested readings -> the flat table: time split, then ``global``, then ``submetering`` lifted.

    The column list is checked after each flatten; the row count is unchanged.
    """
    split = split_date_time(readings.select("meter_id", "Voltage", "global", "submetering", "time"))
    first = assert_columns(flatten_struct(split, "global"), FLAT_AFTER_GLOBAL)
    return assert_columns(flatten_struct(first, "submetering", SUBMETER_NAMES), FLAT_METER_COLUMNS)


def conform_meter(flat: DataFrame) -> DataFrame:
    """The flat meter table in the described target schema."""
    return conform(flat, METER_TARGET, METER_TARGET_RENAMES)
