"""Column constraints and key audits of the warehouse tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.specs import BY_NAME, RELATIONSHIPS, TableSpec


def _violations(spec: TableSpec) -> list[tuple[str, str, Column]]:
    """(column, rule, violation test) for every declared constraint of a table."""
    out = []
    for c in spec.columns:
        if c.name in spec.generated:
            continue
        if c.not_null:
            out.append((c.name, "not_null", F.col(c.name).isNull()))
        if c.max_bytes is not None:
            out.append((c.name, "max_bytes", F.coalesce(F.octet_length(F.col(c.name)) > c.max_bytes, F.lit(False))))
    return out


def enforce_columns(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Fail the job on the first row that breaks a declared NOT NULL or byte-length limit.

    The checks sit in the write projection, so a violating row stops the write
    before it commits anything.  Byte lengths are UTF-8 bytes, not characters.
    """
    tests: dict[str, list[tuple[str, Column]]] = {}
    for name, rule, bad in _violations(spec):
        tests.setdefault(name, []).append((rule, bad))
    cols = []
    for name in df.columns:
        c = F.col(name)
        for rule, bad in tests.get(name, []):
            c = F.when(bad, F.raise_error(F.lit(f"{spec.name}.{name} violates {rule}"))).otherwise(c)
        cols.append(c.alias(name))
    return df.select(*cols)


def constraint_report(df: DataFrame, spec: TableSpec) -> DataFrame:
    """One row per declared constraint: (table_name, column_name, rule, violations), in one pass."""
    checks = _violations(spec)
    agg = df.agg(*[F.count(F.when(bad, 1)).alias(f"c{i}") for i, (_, _, bad) in enumerate(checks)])
    rows = F.array(*[
        F.struct(F.lit(name).alias("column_name"), F.lit(rule).alias("rule"), F.col(f"c{i}").alias("violations"))
        for i, (name, rule, _) in enumerate(checks)
    ])
    return agg.select(F.inline(rows)).select(
        F.lit(spec.name).alias("table_name"), "column_name", "rule", F.col("violations").cast("long")
    )


def audit_primary_key(df: DataFrame, table: str, key: str) -> DataFrame:
    """Declared key values held by two or more rows: (table_name, key_value, row_count). Never rejects."""
    c = F.col(key)
    dtype = dict(df.dtypes)[key]
    return (
        df.where(c.isNotNull())
        .groupBy(c.alias("_k"))
        .agg(F.count(F.lit(1)).alias("row_count"))
        .where(F.col("row_count") > 1)
        .select(F.lit(table).alias("table_name"), text_of(F.col("_k"), dtype).alias("key_value"), "row_count")
    )


def text_of(c: Column, dtype: str) -> Column:
    """Key values as text: integers in decimal, times as ``yyyy-MM-dd HH:mm:ss``."""
    if dtype.startswith("timestamp"):
        return F.date_format(c, "yyyy-MM-dd HH:mm:ss")
    return c.cast("string")
