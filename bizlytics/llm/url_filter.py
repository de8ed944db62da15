"""Allow or block URLs by host and path rules.

A rule names a host and the start of a path, such as ``example.com`` and
``/en/``. It fits its host and all subdomains when the URL's path starts with
the rule's path, and of all rules that fit, the longest one decides.

Each URL is expanded into the combinations of host suffix and path prefix that
a rule could have. Their digests are joined with the rules' digests on a short
prefix, then confirmed in full. Everything runs as built-in functions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bizlytics.llm.text import UPPER, with_row_key
from bizlytics.sources.tables import read_table

PREFIX_DIGITS = 8  # hex digits of a SHA-256 digest that the join compares

DEFAULT_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def rules_table(spark: SparkSession, rules: list[tuple[str, str, str]]) -> DataFrame:
    """Rules as a DataFrame of host, path and verdict; hosts in lower case."""
    rows = F.array(*[F.struct(F.lit(h).alias("host"), F.lit(p).alias("path"),
                              F.lit(v).alias("verdict")) for h, p, v in rules])
    return spark.range(1).select(F.inline(rows))


def split_url(url):
    """Host and path columns of a URL column; both empty without ``://``."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", 1)
    path = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", 2)
    return (F.coalesce(F.translate(host, UPPER, UPPER.lower()), F.lit("")),
            F.coalesce(path, F.lit("")))


def judge_urls(pages: DataFrame, rules: DataFrame, id_col: str = "page_id",
               url_col: str = "url", default: str = "allow") -> DataFrame:
    """One row per page: id, host, path, the deciding rule and its verdict.

    A page that no rule fits has a null rule and the ``default`` verdict. A null
    URL, or one without ``://``, has an empty host and path. Of two rules with
    the same host and path, ``block`` wins; of two of the same length, the one
    with the longer host. Other columns of ``pages`` are not carried along, so
    their names cannot clash; repeated rows each keep their own result row.
    """
    digest = lambda c: F.sha2(c, 256)
    listed = rules.select(
        digest(F.concat("host", "path")).alias("rule_digest"),
        (F.col("verdict") == "block").alias("blocked"))
    listed = listed.withColumn("rule_prefix", F.substring("rule_digest", 1, PREFIX_DIGITS))
    # How many labels and path characters rules have: a few dozen pairs at most.
    shapes = (rules.select(F.size(F.split("host", r"\.")).alias("labels"),
                           F.length("path").alias("chars")).distinct().collect())
    shapes = F.array(*[F.struct(F.lit(s.labels).alias("labels"), F.lit(s.chars).alias("chars"))
                       for s in sorted(shapes)] or
                     [F.struct(F.lit(0).alias("labels"), F.lit(0).alias("chars"))])

    host, path = split_url(F.col(url_col))
    urls = (with_row_key(pages.select(F.col(id_col).alias("id"), F.col(url_col)))
            .select("row_key", "id", host.alias("host"), path.alias("path")))
    fits = lambda s: ((s["labels"] <= F.size(F.split("host", r"\.")))
                      & (s["chars"] <= F.length("path")))
    expanded = (urls.withColumn("shape", F.explode_outer(F.filter(shapes, fits)))
                .withColumn("suffix", F.expr("substring_index(host, '.', -shape.labels)"))
                .withColumn("digest", digest(F.concat(
                    "suffix", F.expr("substring(path, 1, shape.chars)"))))
                .withColumn("digest_prefix", F.substring("digest", 1, PREFIX_DIGITS)))
    hit = F.col("digest") == F.col("rule_digest")
    # Longest rule first, then longest host, then block: packed into one number.
    rank = (F.shiftleft((F.length("suffix") + F.col("shape.chars")).cast("long"), 32)
            + F.length("suffix") * 2 + F.col("blocked").cast("int"))
    best = (expanded.join(listed, F.col("digest_prefix") == F.col("rule_prefix"), "left")
            .groupBy("row_key", "id", "host", "path")
            .agg(F.max(F.when(hit, rank)).alias("best")))
    host_chars = F.shiftright(F.col("best").bitwiseAND(0xFFFFFFFF), 1).cast("int")
    path_chars = F.shiftright("best", 32).cast("int") - host_chars
    rule = F.concat(F.right("host", host_chars), F.left("path", path_chars))
    verdict = (F.when(F.col("best").isNull(), default)
               .when(F.col("best").bitwiseAND(1) == 1, "block").otherwise("allow"))
    return best.select(F.col("id").alias(id_col), "host", "path",
                       F.when(F.col("best").isNotNull(), rule).alias("rule"),
                       verdict.alias("verdict"))


def judge_pages_job(spark: SparkSession, folder: str) -> DataFrame:
    """Judge the URL of every page of a data folder by the default rules."""
    return judge_urls(read_table(spark, folder, "pages"), rules_table(spark, DEFAULT_RULES))
