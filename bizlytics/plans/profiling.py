"""Table profiling and constraint checks: shape, column types, missing values,
declared keys and text lengths.

Each table is scanned once by one global aggregate whose partial results are
merged on the driver side of the plan (a single row per table), so profiling
a wide table costs one pass, whatever its size. Column types come from the
Parquet schema, without reading any rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType, IntegerType, LongType, StringType, StructField, StructType,
)

from bizlytics.sources.tables import BUSINESS_TABLES, TableFolder

COLUMN_TYPES_SCHEMA = StructType([
    StructField("table_name", StringType()), StructField("column_name", StringType()),
    StructField("ordinal_position", IntegerType()), StructField("data_type", StringType()),
    StructField("is_nullable", BooleanType()),
])

# Declared keys and maximum text lengths of the dimension tables.
DECLARED_KEYS = (
    ("meals", "meal_id"), ("diner_menu", "product_id"), ("diner_members", "customer_id"),
    ("runner_orders", "order_id"), ("game_countries", "id"), ("athletes", "id"),
)
DECLARED_LENGTHS = (
    ("game_countries", "country", 50), ("game_countries", "region", 20), ("meals", "eatery", 64),
)


def _union(frames: Sequence[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def census(tables: Mapping[str, DataFrame]) -> DataFrame:
    """(table_name, number_of_attributes, number_of_rows) per table."""
    return _union([
        df.agg(F.count(F.lit(1)).alias("number_of_rows")).select(
            F.lit(name).alias("table_name"),
            F.lit(len(df.columns)).cast("int").alias("number_of_attributes"),
            "number_of_rows")
        for name, df in tables.items()])


def column_types(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    """One metadata row per top-level column, from the schemas alone."""
    rows = [(name, f.name, i + 1, f.dataType.simpleString(), f.nullable)
            for name, df in tables.items() for i, f in enumerate(df.schema.fields)]
    return spark.createDataFrame(rows, COLUMN_TYPES_SCHEMA)


def completeness(tables: Mapping[str, DataFrame]) -> DataFrame:
    """(table_name, column_name, total_rows, non_null) for every column; only
    real NULLs count as missing."""
    frames = []
    for name, df in tables.items():
        counts = df.agg(F.count(F.lit(1)).alias("_total"),
                        *[F.count(F.col(c)).alias(f"_nn{i}") for i, c in enumerate(df.columns)])
        pairs = ", ".join(f"'{c}', _nn{i}" for i, c in enumerate(df.columns))
        frames.append(counts.select(
            F.lit(name).alias("table_name"), F.col("_total").alias("total_rows"),
            F.expr(f"stack({len(df.columns)}, {pairs}) AS (column_name, non_null)"))
            .select("table_name", "column_name", "total_rows",
                    F.col("non_null").cast("bigint").alias("non_null")))
    return _union(frames)


def constraint_audit(tables: Mapping[str, DataFrame],
                     keys: Sequence[tuple[str, str]] = DECLARED_KEYS,
                     lengths: Sequence[tuple[str, str, int]] = DECLARED_LENGTHS) -> DataFrame:
    """(table_name, column_name, rule, violations) for every declared rule,
    zero included: 'null_key', 'duplicate_key' (non-NULL rows minus distinct
    non-NULL keys) and 'too_long' (characters, blanks included)."""
    frames = []
    for table, column in keys:
        df = tables[table]
        agg = df.agg(F.count_if(F.col(column).isNull()).alias("null_key"),
                     (F.count(column) - F.count_distinct(column)).alias("duplicate_key"))
        frames.append(agg.select(
            F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
            F.expr("stack(2, 'null_key', null_key, 'duplicate_key', duplicate_key) "
                   "AS (rule, violations)")))
    for table, column, limit in lengths:
        df = tables[table]
        frames.append(df.agg(F.count_if(F.length(column) > F.lit(limit)).alias("violations"))
                      .select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
                              F.lit("too_long").alias("rule"), "violations"))
    return _union(frames).select("table_name", "column_name", "rule",
                                 F.col("violations").cast("bigint").alias("violations"))


class ConstraintViolation(Exception):
    pass


def enforce(audit: DataFrame, mandatory: Sequence[tuple[str, str, str]]) -> DataFrame:
    """Fail when a mandatory (table, column, rule) has violations; returns the
    audit otherwise. The audit is a few rows, so it is read back to decide."""
    wanted = set(mandatory)
    broken = [r for r in audit.collect()
              if (r.table_name, r.column_name, r.rule) in wanted and r.violations > 0]
    if broken:
        desc = ", ".join(f"{r.table_name}.{r.column_name} {r.rule}={r.violations}" for r in broken)
        raise ConstraintViolation(f"mandatory rules violated: {desc}")
    return audit


# Jobs ------------------------------------------------------------------------

def _tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return TableFolder(spark, folder).many(BUSINESS_TABLES)


def census_job(spark: SparkSession, folder: str) -> DataFrame:
    return census(_tables(spark, folder))


def column_types_job(spark: SparkSession, folder: str) -> DataFrame:
    return column_types(spark, _tables(spark, folder))


def completeness_job(spark: SparkSession, folder: str) -> DataFrame:
    return completeness(_tables(spark, folder))


def constraint_audit_job(spark: SparkSession, folder: str,
                         mandatory: Sequence[tuple[str, str, str]] = ()) -> DataFrame:
    tables = TableFolder(spark, folder)
    needed = {t for t, _ in DECLARED_KEYS} | {t for t, _, _ in DECLARED_LENGTHS}
    audit = constraint_audit(tables.many(sorted(needed)))
    return enforce(audit, mandatory) if mandatory else audit


# Reference SQL (DuckDB) -----------------------------------------------------

TABLE_CENSUS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, CAST((SELECT COUNT(*) FROM (DESCRIBE {t})) AS INTEGER) "
    f"AS number_of_attributes, (SELECT COUNT(*) FROM {t}) AS number_of_rows"
    for t in BUSINESS_TABLES)

CONSTRAINT_AUDIT_SQL = " UNION ALL ".join(
    [f"SELECT '{t}' AS table_name, '{c}' AS column_name, 'null_key' AS rule, "
     f"COUNT(*) FILTER (WHERE {c} IS NULL) AS violations FROM {t} UNION ALL "
     f"SELECT '{t}', '{c}', 'duplicate_key', COUNT({c}) - COUNT(DISTINCT {c}) FROM {t}"
     for t, c in DECLARED_KEYS]
    + [f"SELECT '{t}', '{c}', 'too_long', COUNT(*) FILTER (WHERE length({c}) > {n}) FROM {t}"
       for t, c, n in DECLARED_LENGTHS])


def _completeness_sql() -> str:
    from bizlytics.sources.schemas import column_names
    parts = []
    for t in BUSINESS_TABLES:
        for c in column_names(t):
            parts.append(f"SELECT '{t}' AS table_name, '{c}' AS column_name, "
                         f"COUNT(*) AS total_rows, COUNT(\"{c}\") AS non_null FROM {t}")
    return " UNION ALL ".join(parts)


COLUMN_COMPLETENESS_SQL = _completeness_sql()

COLUMN_TYPES_SQL = f"""
SELECT table_name, column_name, CAST(ordinal_position AS INTEGER) AS ordinal_position,
       CASE WHEN data_type = 'BIGINT' THEN 'bigint' WHEN data_type = 'INTEGER' THEN 'int'
            WHEN data_type = 'VARCHAR' THEN 'string' WHEN data_type = 'DATE' THEN 'date'
            WHEN data_type = 'TIMESTAMP' THEN 'timestamp_ntz' WHEN data_type = 'DOUBLE' THEN 'double'
            WHEN data_type = 'BOOLEAN' THEN 'boolean'
            ELSE lower(data_type) END AS data_type,
       is_nullable = 'YES' AS is_nullable
FROM information_schema.columns
WHERE table_name IN ({", ".join(f"'{t}'" for t in BUSINESS_TABLES)})
"""
