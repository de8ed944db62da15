"""Loading delimited text files into typed tables.

The files follow the usual CSV conventions of database exports: a header
row, fields separated by a delimiter, a quote character that is escaped by
doubling it (``"a ""quoted"" word"``), line breaks allowed inside quoted
fields, an unquoted empty field meaning NULL and a quoted empty field ``""``
meaning the empty string. The schema is declared, never inferred, so the
load is one pass and a malformed row fails the job instead of turning into
NULLs silently.

A record with quoted line breaks may straddle the parts that Spark cuts large files
into. So the quotes of every part are counted first: an odd number before a part means
that it starts within quotes. Each part then finds its own records, and only the pieces
of records that cross a border are put together from several parts. Parsing is left to
Spark's own reader. Fields that hold a quote must be quoted. With ``multiline=False``,
for files without quoted line breaks, the first pass is saved.
"""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from bizlytics.sources.sinks import materialise, replace_table

# A null marker that never occurs in text: an unquoted empty field is then
# read as NULL and a quoted empty field as the empty string.
_NO_NULL_TEXT = "\u0001"

PIECE = pa.schema([("file", pa.string()), ("start", pa.int64()), ("place", pa.int32()), ("value", pa.string()),
                   ("header", pa.bool_())])


def find_records(spark: SparkSession, paths: str | Sequence[str], header: bool) -> DataFrame:
    """``value``: the text of every record of the files, without header rows."""
    lines = spark.read.option("lineSep", "\n").text(paths).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"), "value")
    quotes = F.sum(F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit(""))))
    # One row per part of a file.
    parts = lines.groupBy("file", "start").agg(quotes.alias("quotes"))
    before = Window.partitionBy("file").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("file", "start", (F.coalesce(F.sum("quotes").over(before), F.lit(0)) % 2 == 1).alias("inside"))
    parts = {(r.file, r.start) for r in parts.where("inside").collect()}
    inside = spark.sparkContext.broadcast(parts)

    def run(batches):
        """Whole records, and pieces of records that cross the part's borders: place 0
        goes on from the part before, place 1 begins a record."""
        part, open_, place, piece, first = None, False, 1, [], False
        for batch in batches:
            found = []
            for file, start, line in zip(*(batch.column(c).to_pylist() for c in ("file", "start", "value"))):
                if part != (file, start):
                    if piece:
                        found.append((*part, place, "\n".join(piece), first))
                    part = (file, start)
                    open_, piece, first = part in inside.value, [], header and start == 0
                    place = 0 if open_ else 1
                piece.append(line)
                open_ ^= line.count('"') % 2 == 1
                if not open_:
                    found.append((*part, None if place else 0, "\n".join(piece), first))
                    place, piece, first = 1, [], False
            yield pa.RecordBatch.from_pylist([dict(zip(PIECE.names, row)) for row in found], PIECE)
        if piece:
            yield pa.RecordBatch.from_pylist([dict(zip(PIECE.names, (*part, place, "\n".join(piece), first)))], PIECE)

    pieces = materialise(lines.mapInArrow(run, "file string, start long, place int, value string, header boolean"))
    whole = pieces.where("place is null").select("value", "header")
    # A record begins at each piece with place 1 and takes in all pieces up to the next.
    order = Window.partitionBy("file").orderBy("start", "place")
    crossing = (pieces.where("place is not null").withColumn("record", F.sum("place").over(order))
                .groupBy("file", "record")
                .agg(F.array_sort(F.collect_list(F.struct("start", "place", "value"))).alias("pieces"), F.max("header").alias("header"))
                .select(F.array_join("pieces.value", "\n").alias("value"), "header"))
    value = F.regexp_replace("value", "\r$", "")
    return whole.union(crossing).where("not header").select(value.alias("value")).where("value <> ''")


def read_delimited(spark: SparkSession, paths: str | Sequence[str], schema: StructType | str,
                   sep: str = ",", header: bool = True, multiline: bool = True) -> DataFrame:
    """Read delimited files with a declared schema (columns by position)."""
    options = {"sep": sep, "quote": '"', "escape": '"', "nullValue": _NO_NULL_TEXT, "mode": "FAILFAST"}
    paths = [paths] if isinstance(paths, str) else list(paths)
    if not multiline:
        return spark.read.schema(schema).options(**options, header=header, enforceSchema=True).csv(paths)
    fields = schema if isinstance(schema, str) else ", ".join(
        f"`{f.name.replace('`', '``')}` {f.dataType.simpleString()}" for f in schema)
    record = F.from_csv("value", fields, options | {"multiLine": "true"})
    return find_records(spark, paths, header).select(record.alias("record")).select("record.*")


def load_delimited(spark: SparkSession, paths: str | Sequence[str], schema: StructType,
                   table: str, sep: str = ",", header: bool = True,
                   multiline: bool = True) -> DataFrame:
    """Load delimited files into the Parquet table at ``table``, replacing it
    whole, and return the table as written."""
    return replace_table(read_delimited(spark, paths, schema, sep, header, multiline), table, schema=schema)


def write_delimited(df: DataFrame, path: str, sep: str = ",") -> None:
    """Write ``df`` as delimited files in the same conventions (header row,
    doubled quotes, NULL as an unquoted empty field), replacing ``path``."""
    (df.write.mode("overwrite")
       .option("header", True).option("sep", sep)
       .option("quote", '"').option("escape", '"')
       .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
       .csv(path))
