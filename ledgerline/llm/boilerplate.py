"""Remove lines that appear on many different sites, such as menus, notices and licence footers.

A line is classified by its distinct site count, regardless of how often a single site repeats it.
Sites are counted with a HyperLogLog sketch per line hash. Sketches are built per task and merged during
aggregation, so even a line on every page costs only one small sketch per task. Exact counts are computed
only for lines whose estimate is within the error margin of the threshold.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    btrim,
    col,
    collect_set,
    count_distinct,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    posexplode,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from ledgerline.functions.columns import coalesce_zero
from ledgerline.llm.rows import (
    join_materialized,
    bind_once,
    named,
    checkpoint_with_cleanup,
    with_lookup,
)

_WHITESPACE = " \t\v\f\r"
# Estimates within this many standard errors of the threshold need an exact count.
_ERROR_MARGIN_SIGMAS = 6


def find_boilerplate_lines(
    lines_df: DataFrame, least_sites: int, sketch_bits: int = 12
) -> DataFrame:
    """Find lines that appear on at least ``least_sites`` sites, given ``(line, site, id)`` occurrences.

    Returns ``(line, first_id, n_sites, exact)``; ``n_sites`` is an estimate unless ``exact`` is true.
    """
    sketch = hll_sketch_agg("site", sketch_bits)
    estimates_df = lines_df.groupBy("line").agg(
        F.min("id").alias("first_id"), hll_sketch_estimate(sketch).alias("n_sites")
    )
    error_factor = 1 + _ERROR_MARGIN_SIGMAS * 1.04 / math.sqrt(2**sketch_bits)
    candidates_df = checkpoint_with_cleanup(
        estimates_df.filter(col("n_sites") >= math.floor(least_sites / error_factor))
    )
    is_above_margin = col("n_sites") > math.ceil(least_sites * error_factor)

    borderline_df = join_materialized(
        lines_df.select("line", "site"),
        candidates_df.filter(~is_above_margin),
        ["line"],
    )
    # Without the rebalance, Spark would reuse the join's partitioning for the count and could not split skewed keys.
    rebalanced_df = borderline_df.select("line", "first_id", "site").hint("rebalance")
    exact_counts_df = rebalanced_df.groupBy("line", "first_id").agg(
        count_distinct("site").alias("n_sites")
    )
    confirmed_df = exact_counts_df.filter(col("n_sites") >= least_sites).withColumn(
        "exact", lit(True)
    )
    return (
        candidates_df.filter(is_above_margin)
        .withColumn("exact", lit(False))
        .unionByName(confirmed_df)
    )


def remove_boilerplate(
    documents_df: DataFrame,
    least_sites: int = 10,
    keep_first: bool = False,
    sketch_bits: int = 12,
    id_col: str = "doc_id",
    text_col: str = "text",
    site_col: str = "source",
) -> DataFrame:
    """Remove boilerplate lines, adding ``kept_text``, ``n_lines`` and ``n_removed_lines``.

    Text is split on ``\\n``, and lines are trimmed and compared by 64-bit hash. A line found on at least
    ``least_sites`` sites is removed everywhere. With ``keep_first``, it is retained in the document with
    the lowest id, so that an article syndicated across many sites is not lost entirely.

    Blank lines are always kept. Null sites are not counted, but their documents are still cleaned. Null
    text stays null and has no lines. Duplicate rows do not affect site counts and get the same result.
    """
    full_text = named(text_col).cast("string")
    doc_key = struct(named(id_col).alias("id"), xxhash64(full_text).alias("content"))
    site_hash = when(named(site_col).isNotNull(), xxhash64(named(site_col)))
    split_df = documents_df.select(
        doc_key.alias("key"),
        site_hash.alias("site"),
        split(full_text, "\n").alias("lines"),
    )
    lines_df = checkpoint_with_cleanup(
        split_df.select("key", "site", posexplode("lines").alias("number", "line"))
        .withColumn("line", btrim("line", lit(_WHITESPACE)))
        .filter(col("line") != "")
        .withColumn("line", xxhash64("line"))
    )

    boilerplate_df = find_boilerplate_lines(
        lines_df.select("line", "site", "key.id"), least_sites, sketch_bits
    )
    removed_lines_df = join_materialized(
        lines_df.drop("site"), boilerplate_df.select("line", "first_id"), ["line"]
    )
    if keep_first:
        removed_lines_df = removed_lines_df.filter(
            ~col("key.id").eqNullSafe(col("first_id"))
        )
    removed_indices_df = removed_lines_df.groupBy("key").agg(collect_set("number"))

    def clean_text(removed_indices: Column) -> Column:
        def drop_lines(lines: Column) -> Column:
            retained_indices = array_except(
                sequence(lit(0), size(lines) - 1), removed_indices
            )
            kept_text = array_join(
                transform(retained_indices, lambda index: lines[index]), "\n"
            )
            return struct(
                when(removed_indices.isNull(), full_text)
                .otherwise(kept_text)
                .alias("kept_text"),
                coalesce_zero(array_size(lines)).cast("long").alias("n_lines"),
                coalesce_zero(array_size(removed_indices))
                .cast("long")
                .alias("n_removed_lines"),
            )

        return bind_once(split(full_text, "\n"), drop_lines)

    return with_lookup(documents_df, doc_key, removed_indices_df, clean_text)
