"""URL filters: allow and block rules on hosts and paths, applied to any number of URLs.

A rule names a host and a path prefix; it fits the host, all its subdomains, and every path that
starts with the prefix. Each URL is expanded into the host-suffix and path-prefix expressions that
some rule could equal. Expressions meet rules in an equi-join on a short hash prefix, the full
digest confirms the match, and the longest matching rule decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.sources.tables import table_path

#: (host, path prefix, verdict)
PAGE_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]
DEFAULT_VERDICT = "allow"
PREFIX_DIGITS = 8
URL_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def rule_table(spark: SparkSession, rules: list[tuple[str, str, str]]) -> DataFrame:
    """A table ``host, path, verdict`` from a short list of rules."""
    rows = F.array(*[F.struct(F.lit(h).alias("host"), F.lit(p).alias("path"), F.lit(v).alias("verdict"))
                     for h, p, v in rules])
    return spark.range(1).select(F.inline(rows))


def url_host(url: Column) -> Column:
    """The part after the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z lower-cased."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), URL_PARTS, 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """The part between the host and ``?``, ``#`` or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), URL_PARTS, 2)


def _labels(host: Column) -> Column:
    return F.length(host) - F.length(F.replace(host, F.lit("."), F.lit(""))) + 1


def judge_urls(urls: DataFrame, rules: DataFrame, url: str = "url") -> DataFrame:
    """``urls`` with ``host``, ``path``, ``rule`` (``host + path`` of the deciding rule) and ``verdict``.

    ``rules`` has ``host``, ``path`` and ``verdict``. The longest matching rule wins; of equally long
    ones the one with the longer host, then ``block`` before ``allow``. URLs that no rule fits are
    allowed with a null rule. A null URL, or one without ``://``, has an empty host and path. Every
    input row gives one output row, repeated rows included; existing columns named like the new ones
    are replaced. Without rules every URL is allowed.

    Only expressions shaped like a rule (so many host labels, so long a path) are made, so the driver
    reads one row per distinct rule shape, never the rules themselves.
    """
    spark = urls.sparkSession
    shapes = [tuple(r) for r in rules.select(_labels(F.col("host")), F.length("path")).distinct().collect()]
    keep = [c for c in urls.columns if c not in ("host", "path", "rule", "verdict")]
    parsed = urls.select(F.struct(*[F.col(f"`{c}`") for c in keep], url_host(F.col(f"`{url}`")).alias("host"),
                                  url_path(F.col(f"`{url}`")).alias("path")).alias("row"))
    if not shapes:
        return parsed.select("row.*", F.lit(None).cast("string").alias("rule"), F.lit(DEFAULT_VERDICT).alias("verdict"))

    host, path = F.col("row.host"), F.col("row.path")
    expressions = F.array_compact(F.array(*[
        F.when((_labels(host) >= n) & (F.length(path) >= size),
               F.concat(F.substring_index(host, ".", -n), F.substring(path, 1, size)))
        for n, size in shapes]))
    expanded = (
        parsed.withColumn("row_id", F.monotonically_increasing_id())
        .select("row_id", "row", F.explode_outer(expressions).alias("expression"))
        .withColumn("digest", F.sha2("expression", 256))
        .withColumn("short", F.substring("digest", 1, PREFIX_DIGITS))
    )
    rule = F.concat("host", "path")
    hashed = rules.select(
        F.substring(F.sha2(rule, 256), 1, PREFIX_DIGITS).alias("short"), F.sha2(rule, 256).alias("rule_digest"),
        F.struct(F.length(rule).alias("size"), F.length("host").alias("host_size"), F.col("verdict"),
                 rule.alias("rule")).alias("match")).distinct()
    judged = (
        expanded.join(hashed, "short", "left")
        .withColumn("match", F.when(F.col("digest") == F.col("rule_digest"), F.col("match")))
        .groupBy("row_id").agg(F.first("row").alias("row"), F.max("match").alias("match"))
    )
    return judged.select("row.*", F.col("match.rule").alias("rule"),
                         F.coalesce("match.verdict", F.lit(DEFAULT_VERDICT)).alias("verdict"))


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """The verdict of the page rules on every crawled page, by URL."""
    pages = spark.read.parquet(table_path(root, "pages")).select("page_id", "url")
    return judge_urls(pages, rule_table(spark, PAGE_RULES)).select("page_id", "host", "path", "rule", "verdict")


PAGE_VERDICTS_SQL = r"""
WITH parts AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '^.*?://([^/?#]*)([^?#]*)', 1, 's'),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '^.*?://([^/?#]*)([^?#]*)', 2, 's') AS path
    FROM pages),
rules(rule_host, rule_path, verdict) AS (VALUES
    ('com', '/', 'allow'), ('example.com', '/en/', 'block'), ('www.example.com', '/en/', 'allow'),
    ('net', '/es/', 'block'), ('net', '/fr/', 'block')),
hits AS (
    SELECT page_id, rule_host || rule_path AS rule, verdict,
           row_number() OVER (PARTITION BY page_id ORDER BY length(rule_host || rule_path) DESC) AS place
    FROM parts JOIN rules ON (host = rule_host OR ends_with(host, '.' || rule_host)) AND starts_with(path, rule_path))
SELECT p.page_id, p.host, p.path, h.rule, coalesce(h.verdict, 'allow') AS verdict
FROM parts p LEFT JOIN hits h ON p.page_id = h.page_id AND h.place = 1
"""
