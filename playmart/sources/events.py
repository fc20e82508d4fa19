"""Staging the raw event log: JSON lines mapped to typed columns by a JSON path map.

A line is staged when it is exactly one JSON object whose keys are all mapped
names (exact case) and whose present non-null values have their column's JSON
type.  Every other line is rejected with a reason:

* ``not_json``: blank, cut short, two objects, or not an object;
* ``unknown_key``: a key that is not one of the mapped names;
* ``wrong_type``: a value of the wrong JSON type (for example ``"ts":"..."``).

Parsing and checks use Spark's JSON and variant functions, so lines never
leave the JVM.  The checks are strict where Spark's JSON reader is lenient: it
reads numbers into string columns, ignores unknown keys and stops after the
first object of a line.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playmart.specs import LOG_FIELDS

NOT_JSON, UNKNOWN_KEY, WRONG_TYPE = "not_json", "unknown_key", "wrong_type"

_PATH_KEY = re.compile(r"""^\$(?:\['(?P<a>[^']*)'\]|\["(?P<b>[^"]*)"\]|\.(?P<c>[A-Za-z_][A-Za-z0-9_]*))$""")


def path_key(json_path: str) -> str:
    """The top-level key a JSONPath such as ``$['artist']`` or ``$.artist`` names."""
    m = _PATH_KEY.match(json_path)
    if not m:
        raise ValueError(f"unsupported JSON path: {json_path!r}")
    return m.group("a") or m.group("b") or m.group("c")


def read_path_map(paths: DataFrame) -> list[tuple[str, str]]:
    """The (column, key) pairs of a JSON path map, in staging column order.

    The map is configuration with one row per staging column, so it is small
    by construction; a map of any other size is refused.
    """
    rows = paths.select("position", "json_path").limit(len(LOG_FIELDS) + 1).collect()
    if len(rows) != len(LOG_FIELDS):
        raise ValueError(f"JSON path map must have {len(LOG_FIELDS)} rows, found {len(rows)}")
    by_pos = {int(r["position"]): r["json_path"] for r in rows}
    if sorted(by_pos) != list(range(1, len(LOG_FIELDS) + 1)):
        raise ValueError("JSON path map positions must be 1..18")
    return [(LOG_FIELDS[p - 1].name, path_key(by_pos[p])) for p in range(1, len(LOG_FIELDS) + 1)]


def default_path_map() -> list[tuple[str, str]]:
    """Each staging column read from the key of the same name."""
    return [(c.name, c.name) for c in LOG_FIELDS]


def _json_path(key: str) -> str:
    return "$['" + key.replace("'", "\\'") + "']"


def json_type_ok(v: Column, key: str, dtype: T.DataType) -> Column:
    """True when ``key`` is absent, JSON null, or holds a value of the JSON type ``dtype`` requires."""
    path = _json_path(key)
    t = F.schema_of_variant(F.try_variant_get(v, path, "variant"))
    absent = t.isNull() | (t == "VOID")
    number = t.isin("BIGINT", "DOUBLE", "FLOAT") | t.startswith("DECIMAL")
    if isinstance(dtype, T.StringType):
        ok = t == "STRING"
    elif isinstance(dtype, (T.IntegerType, T.LongType)):
        ok = (t == "BIGINT") & F.try_variant_get(v, path, dtype.simpleString()).isNotNull()
    elif isinstance(dtype, (T.DoubleType, T.FloatType, T.DecimalType)):
        ok = number & F.try_variant_get(v, path, dtype.simpleString()).isNotNull()
    else:
        raise TypeError(f"no JSON type rule for {dtype}")
    return absent | ok


# JSON value types (as schema_of_variant names them) each column type accepts; VOID is JSON null.
ACCEPTED_TYPES = {
    "string": "STRING|VOID",
    "int": "BIGINT|VOID",
    "bigint": "BIGINT|VOID",
    "double": "BIGINT|DOUBLE|FLOAT|DECIMAL|VOID",
    "decimal": "BIGINT|DOUBLE|FLOAT|DECIMAL|VOID",
}


def _type_class(dtype: T.DataType) -> str:
    name = dtype.simpleString()
    return "decimal" if name.startswith("decimal") else name


def types_ok(v: Column, keys: list[tuple[str, T.DataType]]) -> Column:
    """True when every listed key is absent or holds a value of its column's JSON type.

    One ``schema_of_variant`` over the whole object names each top-level
    value's type; a single pattern then finds any key whose type its column
    does not accept.  The pattern also finds such keys inside nested values, so
    a record with a hit is looked at key by key.  Whole and decimal numbers are
    also checked for range.
    """
    groups: dict[str, list[str]] = {}
    for key, dtype in keys:
        groups.setdefault(_type_class(dtype), []).append(re.escape(key))
    wrong = "|".join(
        f"(?:(?:<|, )(?:{'|'.join(names)}): (?!(?:{ACCEPTED_TYPES[cls]})\\b))" for cls, names in groups.items())
    each = F.lit(True)
    for key, dtype in keys:
        each = each & json_type_ok(v, key, dtype)
    ok = F.when(F.schema_of_variant(v).rlike(wrong), each).otherwise(True)
    for key, dtype in keys:
        if isinstance(dtype, (T.IntegerType, T.DecimalType)):
            value = F.try_variant_get(v, _json_path(key), "variant")
            fits = F.try_variant_get(v, _json_path(key), dtype.simpleString()).isNotNull()
            ok = ok & (value.isNull() | F.is_variant_null(value) | fits)
    return ok


def typed_values(text: Column, keys: list[tuple[str, str, T.DataType]]) -> list[Column]:
    """The values of valid records, read by key with one typed JSON parse, aliased to their columns."""
    schema = T.StructType([T.StructField(key, dtype) for _, key, dtype in keys])
    rec = F.from_json(text, schema, {"mode": "PERMISSIVE"})
    return [rec[key].alias(col) for col, key, _ in keys]


def one_object(text: Column) -> tuple[Column, Column]:
    """(parsed variant, is exactly one JSON object) for a text column.

    ``try_parse_json`` stops after the first value, so the text is also read
    as the body of an array, which must then hold exactly one element, and two
    with another one after it: a bracket in the text would end the array early.
    """
    v = F.try_parse_json(text)
    single = (F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1) & (
        F.json_array_length(F.concat(F.lit("["), text, F.lit(",0]"))) == 2)
    is_obj = v.isNotNull() & F.coalesce(single, F.lit(False)) & F.schema_of_variant(v).startswith("OBJECT")
    return v, F.coalesce(is_obj, F.lit(False))


def parse_log_lines(lines: DataFrame, path_map: list[tuple[str, str]] | None = None,
                    line_col: str = "line") -> DataFrame:
    """Add the 18 typed staging columns and ``reason`` (null for valid lines) to a DataFrame of lines."""
    path_map = path_map or default_path_map()
    types = {c.name: c.dtype for c in LOG_FIELDS}
    text = F.col(line_col)
    v, is_obj = one_object(text)
    allowed = F.array(*[F.lit(k) for _, k in path_map])
    unknown = F.size(F.array_except(F.json_object_keys(text), allowed)) > 0
    type_ok = types_ok(F.col("_v"), [(key, types[col]) for col, key in path_map])
    reason = (
        F.when(~F.col("_obj"), F.lit(NOT_JSON))
        .when(F.col("_unknown"), F.lit(UNKNOWN_KEY))
        .when(~type_ok, F.lit(WRONG_TYPE))
    )
    values = typed_values(text, [(col, key, types[col]) for col, key in path_map])
    staged = lines.select("*", v.alias("_v"), is_obj.alias("_obj"), unknown.alias("_unknown"))
    return staged.select(*lines.columns, *values, reason.alias("reason"))


def split_parsed_lines(parsed: DataFrame, keep_file: bool = False, first_key: int = 0) -> tuple[DataFrame, DataFrame]:
    """(staged rows, rejected lines) of lines parsed by :func:`parse_log_lines`.

    Staged rows have ``event_key`` and the 18 staging columns (and
    ``log_file`` when ``keep_file``); rejected lines have ``log_file, line_no,
    reason, line``.  Keys are distinct numbers from ``first_key`` on, given in the pass that
    writes the rows, so repeated lines and files of one date have keys of their own.
    """
    cols = [(F.monotonically_increasing_id() + first_key).alias("event_key")] + [c.name for c in LOG_FIELDS]
    if keep_file:
        cols.append("log_file")
    staged = parsed.where(F.col("reason").isNull()).select(*cols)
    rejected = parsed.where(F.col("reason").isNotNull()).select("log_file", "line_no", "reason", "line")
    return staged, rejected


def stage_log_lines(lines: DataFrame, path_map: list[tuple[str, str]] | None = None,
                    keep_file: bool = False) -> tuple[DataFrame, DataFrame]:
    """(staged rows, rejected lines) from a DataFrame of ``log_file, line_no, line``."""
    return split_parsed_lines(parse_log_lines(lines, path_map), keep_file)


def read_log_folder(spark: SparkSession, root: str) -> DataFrame:
    """Every daily log file under a nested folder as ``log_file, line_no, line`` (lines numbered from 1).

    ``log_file`` is the path relative to the folder's parent, as in
    ``log_data/2024/01/2024-01-05-events.json``.  Files are read by lines, so a
    large one is split over several tasks.  Lines are numbered within each
    split; a small table of the splits' line counts gives the numbers before it.
    """
    base = root.rstrip("/").rsplit("/", 1)[0]
    rel = F.regexp_replace(F.col("_metadata.file_path"), "^.*?" + re.escape(base.split(":", 1)[-1]) + "/", "")
    lines = spark.read.option("recursiveFileLookup", "true").option("lineSep", "\n").text(root).select(
        rel.alias("log_file"), F.col("_metadata.file_block_start").alias("_start"), F.monotonically_increasing_id().alias("_id"),
        F.col("value").alias("line"))
    splits = lines.groupBy("log_file", "_start").agg(F.min("_id").alias("_first"), F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("log_file").orderBy("_start").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    return lines.join(splits, ["log_file", "_start"]).select(
        "log_file", (F.col("_id") - F.col("_first") + F.col("_before") + 1).cast("int").alias("line_no"), "line")
