"""Fuzzy matching of merchant names within an edit distance of one."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    explode,
    floor,
    left,
    lit,
    min_by,
    monotonically_increasing_id,
    sequence,
    size,
    struct,
    substr,
    xxhash64,
)

from ledgerline import runtime
from ledgerline.functions.text import merchant_name
from ledgerline.operators.graph import connected_components
from ledgerline.operators.skew import join_salted

# Shorter names are too often one edit away from a different merchant.
MIN_NAME_LENGTH = 10


def explode_typo_patterns(
    names: DataFrame, least_length: int = MIN_NAME_LENGTH
) -> DataFrame:
    """Explode each ``name`` of at least ``least_length`` characters into one row per ``pattern``.

    A pattern is the name with a wildcard replacing one character or inserted at one position. Two
    names share a pattern if and only if they differ by one insertion, deletion or substitution, so
    grouping by pattern finds every match without pairwise comparison. A pattern matches at most
    alphabet size + 1 names and is stored as a 128-bit hash.
    """
    name, length = col("name"), F.length("name")
    prefix = left(name, floor(col("gap") / 2).cast("int"))
    suffix = substr(name, ceil(col("gap") / 2).cast("int") + 1)
    pattern = struct(xxhash64(prefix, suffix), xxhash64(lit(1), suffix, prefix))
    # Repartition first because the explode produces about two rows per character of each name.
    repartitioned = names.filter(length >= least_length).repartition(
        runtime.get_shuffle_partitions(names.sparkSession), "name"
    )
    exploded = repartitioned.withColumn("gap", explode(sequence(lit(0), 2 * length)))
    return exploded.select(*names.columns, pattern.alias("pattern"))


def name_groups(staged: DataFrame, least_length: int = MIN_NAME_LENGTH) -> DataFrame:
    """Assign each merchant name to a group: a connected component of names linked by single edits.

    Each group is labeled with its most frequent name.
    """
    names = runtime.materialize(
        staged.groupBy(merchant_name("bank_description").alias("name"))
        .agg(count_distinct("trn_id").alias("transactions"))
        .filter(col("name").isNotNull())
        .withColumn("node", monotonically_increasing_id())
    )
    # Names that share a pattern form a clique, so edges to its smallest node preserve connectivity.
    cliques = (
        explode_typo_patterns(names, least_length)
        .groupBy("pattern")
        .agg(collect_list("node").alias("nodes"))
    )
    edges = cliques.filter(size("nodes") > 1).select(
        array_min("nodes"), explode("nodes")
    )

    members = names.join(connected_components(edges), "node", "left").withColumn(
        "component", coalesce("component", "node")
    )
    groups = members.groupBy("component").agg(
        min_by("name", struct(-col("transactions"), "name")).alias("group_name"),
        count("*").alias("group_size"),
    )
    return join_salted(members, groups, ["component"]).select(
        "name", "transactions", "group_name", "group_size"
    )
