"""Removal of boilerplate lines repeated across a site's pages, such as menus, banners and footers."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.llm.documents import materialize_and_free_shuffle

_WHITESPACE_CHARS = " \t\r\x0b\x0c"


@dataclass(frozen=True)
class BoilerplateRule:
    """A line is boilerplate if it appears on more than ``ratio`` of a host's pages and on at least ``min_pages``.

    Without ``min_pages``, every line of a host with few pages would exceed the ratio.
    """

    ratio: float = 0.02
    min_pages: int = 5

    def __post_init__(self) -> None:
        if not 0 < self.ratio <= 1:
            raise ValueError("ratio must be above 0 and at most 1")


def url_host(url: Column | str) -> Column:
    """Extract the lowercase host of a URL without ``www.``; null if the URL has no host or is malformed."""
    return F.regexp_replace(F.lower(F.try_parse_url(url, F.lit("HOST"))), r"^www\.", "")


def find_boilerplate_lines(
    docs: DataFrame, host: Column, rule: BoilerplateRule = BoilerplateRule()
) -> DataFrame:
    """Return ``host``, ``line_key``, ``pages`` and ``host_pages`` for every line that meets the rule.

    Only 64-bit line hashes are shuffled, partially aggregated per task and partitioned by host and hash.
    """
    pages = docs.select(host.alias("host"), "text").filter("host IS NOT NULL")
    totals = materialize_and_free_shuffle(
        pages.groupBy("host").agg(F.count("*").alias("host_pages")), "host-pages"
    )
    lines = pages.select(
        "host",
        F.explode(F.array_distinct(F.array_compact(_hash_lines("text")))).alias(
            "line_key"
        ),
    )
    line_counts = lines.groupBy("host", "line_key").agg(F.count("*").alias("pages"))
    frequent_lines = line_counts.filter(F.col("pages") >= rule.min_pages).join(
        totals, "host"
    )
    return frequent_lines.filter(F.col("pages") / F.col("host_pages") > rule.ratio)


def remove_boilerplate(
    docs: DataFrame, host: Column, rule: BoilerplateRule = BoilerplateRule()
) -> DataFrame:
    """Remove each host's boilerplate lines from ``text`` and add ``n_lines_removed``, keeping every row.

    Lines are split on line feeds and compared with surrounding whitespace trimmed. Blank lines are always
    kept. A line counts once per page, and every row counts as a page, including duplicates. A null text
    stays null but counts as a page; a page with only boilerplate becomes empty; a page without a host is
    unchanged. Other columns are preserved, except that an existing ``n_lines_removed`` is replaced.
    """
    # A host's list is bounded by its average lines per page divided by the ratio, regardless of page
    # count. Materializing the lists gives Spark size statistics: it broadcasts them if they are small,
    # which avoids shuffling the text, and otherwise splits the skewed partitions of large hosts.
    by_host = (
        find_boilerplate_lines(docs, host, rule)
        .groupBy("host")
        .agg(F.collect_list("line_key").alias("boilerplate"))
    )
    # Temporarily rename the other columns by position to avoid name collisions.
    original_cols = [name for name in docs.columns if name.lower() != "n_lines_removed"]
    temp_cols = [
        "text" if name.lower() == "text" else f"column{index}"
        for index, name in enumerate(original_cols)
    ]
    pages = docs.select(host, *(F.col(f"`{name}`") for name in original_cols)).toDF(
        "host", *temp_cols
    )
    joined = pages.join(
        materialize_and_free_shuffle(by_host, "boilerplate"), "host", "left"
    )

    # Each step uses a single-row explode as an optimization barrier. With a plain projection, Catalyst would
    # inline the steps into a caller's filter and re-evaluate the earlier ones for every line.
    matched_keys = F.coalesce(
        F.array_intersect("boilerplate", _hash_lines("text")), F.array()
    )
    indexed = joined.withColumn(
        "found", F.explode(F.transform(F.array(matched_keys), _build_hash_table))
    )
    lines = F.split("text", "\n")
    content_lines = F.when(
        F.size("found") > 1,
        F.filter(
            lines, lambda line: ~_hash_table_contains(F.col("found"), _hash_line(line))
        ),
    )
    filtered = indexed.withColumn("kept", F.explode(F.array(content_lines)))

    n_removed = F.when(F.col("kept").isNull(), 0).otherwise(
        F.size(lines) - F.size("kept")
    )
    cleaned = filtered.withColumns(
        {"text": F.coalesce(F.array_join("kept", "\n"), "text"), "removed": n_removed}
    )
    return cleaned.select(*temp_cols, "removed").toDF(*original_cols, "n_lines_removed")


def _build_hash_table(keys: Column) -> Column:
    """Partition n keys into 1 + sqrt(n) buckets to avoid quadratic lookup time on pages with many keys."""
    max_idx = F.floor(F.sqrt(F.size(keys)))
    return F.transform(
        F.sequence(F.lit(0), max_idx),
        lambda i: F.filter(keys, lambda k: F.pmod(k, max_idx + 1) == i),
    )


def _hash_table_contains(table: Column, key: Column) -> Column:
    return F.array_contains(
        F.get(table, F.pmod(key, F.size(table)).cast("int")), key
    ).eqNullSafe(True)


def _hash_lines(text_col: str) -> Column:
    return F.transform(F.split(text_col, "\n"), _hash_line)


def _hash_line(line: Column) -> Column:
    """Hash a line after trimming whitespace; null for a blank line."""
    trimmed = F.btrim(line, F.lit(_WHITESPACE_CHARS))
    return F.when(trimmed != "", F.xxhash64(trimmed))
