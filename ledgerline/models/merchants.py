"""Entity resolution of transaction descriptions to merchants.

Descriptions are first normalized to names by removing case, accents, branch numbers and payment
processor prefixes. Two names are then merged if they differ by a typo, truncation or trailing note,
share a merchant code and pass a usage check. Candidates are generated by blocking on hashed keys,
which avoids pairwise comparison.
"""

import unicodedata

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    explode,
    greatest,
    isnotnull,
    least,
    left,
    length,
    lit,
    lower,
    md5,
    min_by,
    nullif,
    regexp_extract,
    regexp_replace,
    sequence,
    size,
    struct,
    translate,
    trim,
    when,
    xxhash64,
)

from ledgerline.functions.columns import evaluate_once
from ledgerline.functions.text import merchant_name
from ledgerline.operators.graph import connected_components
from ledgerline.operators.skew import join_lookup, join_salted
from ledgerline.operators.spelling import MIN_NAME_LENGTH, explode_typo_patterns
from ledgerline.plans.report import Report, build_report
from ledgerline.plans.tables import Tables
from ledgerline.runtime import materialize
from ledgerline.schemas import RAW_CORE_SCHEMA, STAGING_SCHEMA
from ledgerline.sources.catalog import Namespace

# A "WORD*" prefix is treated as a payment processor if it precedes at least this many distinct names.
MIN_PROCESSOR_MERCHANTS = 3
# Similar names with no shared customer are merged only if one is at least this many times as frequent.
VARIANT_USAGE_RATIO = 5

_PROCESSOR_PREFIX_PATTERN = r"\A\s*([\p{L}\p{N}]+)\s?\*"
_NOTE_PATTERN = r"(?s)(?<=\S)\s*[;\\\n].*"
# Maps precomposed accented Latin, Greek and Cyrillic letters to their base letters.
_BASE_LETTERS = {
    letter: unicodedata.normalize("NFD", letter)[0]
    for letter in map(chr, range(0xC0, 0x500))
    if letter.islower() and len(unicodedata.normalize("NFD", letter)) > 1
}


def _most_frequent(column: str) -> Column:
    return min_by(column, when(isnotnull(column), struct(-col("transactions"), column)))


def count_description_usage(raw: DataFrame, staged: DataFrame) -> DataFrame:
    """Count distinct transactions per description, merchant code and account across both tables."""
    transactions = raw.select(
        "account_id", "id", "description", col("originalmcc").alias("mcc")
    ).union(staged.select("account_id", "trn_id", "bank_description", "mcc"))
    return (
        transactions.filter(col("description").isNotNull())
        .groupBy("description", "mcc", "account_id")
        .agg(count_distinct("id").alias("transactions"))
    )


def with_normalized_names(usage: DataFrame) -> DataFrame:
    """Add each description's normalized ``name`` and ``head`` (the name without a possible trailing note).

    A description with no letters is used as its own name.
    """
    prefix = nullif(
        lower(regexp_extract("description", _PROCESSOR_PREFIX_PATTERN, 1)), lit("")
    )
    parsed = usage.withColumns(
        {
            "prefix": prefix,
            "rest": regexp_replace("description", _PROCESSOR_PREFIX_PATTERN, ""),
        }
    )
    processors = (
        parsed.filter(col("prefix").isNotNull())
        .groupBy("prefix")
        .agg(count_distinct(merchant_name("rest")).alias("merchants"))
        .filter(col("merchants") >= MIN_PROCESSOR_MERCHANTS)
    )
    text = when(col("merchants").isNull(), col("description")).otherwise(col("rest"))
    unaccented = translate(
        regexp_replace(lower(text), r"\p{M}", ""),
        "".join(_BASE_LETTERS),
        "".join(_BASE_LETTERS.values()),
    )
    normalized = join_lookup(parsed, processors, ["prefix"]).withColumn(
        "plain", evaluate_once(unaccented)
    )
    name = coalesce(merchant_name("plain"), trim("plain")).alias("name")
    return normalized.select(
        *usage.columns,
        name,
        merchant_name(regexp_replace("plain", _NOTE_PATTERN, "")).alias("head")
    )


def _find_match_candidates(names: DataFrame) -> DataFrame:
    """Pair each name's ``entry`` with its most frequent ``match`` by typo pattern, prefix and head."""
    names = names.filter(col("name").rlike(r"\p{L}"))
    entry = struct("transactions", "node").alias("entry")
    typo_matches = (
        explode_typo_patterns(names.drop("head"))
        .groupBy("pattern", "mcc")
        .agg(collect_list(entry).alias("entries"))
        .filter(size("entries") > 1)
        .select(explode("entries").alias("entry"), array_max("entries").alias("match"))
    )
    prefix_lengths = sequence(lit(MIN_NAME_LENGTH), length("name") - 1)
    prefix_index = (
        names.filter(length("name") > MIN_NAME_LENGTH)
        .withColumn("cut", explode(prefix_lengths))
        .groupBy("cut", xxhash64(left("name", "cut"), "mcc").alias("stem"))
        .agg(F.max(entry).alias("match"))
    )
    prefix_matches = (
        names.select(
            entry, length("name").alias("cut"), xxhash64("name", "mcc").alias("stem")
        )
        .join(prefix_index, ["cut", "stem"])
        .select("entry", "match")
    )
    names_with_notes = names.filter(col("head") != col("name")).select(
        entry, "head", "mcc"
    )
    base_names = names.select(entry, "name", "mcc").toDF("match", "head", "mcc")
    note_matches = join_salted(
        names_with_notes, base_names, ["head", "mcc"], "inner"
    ).select("entry", "match")
    return (
        typo_matches.union(prefix_matches)
        .union(note_matches)
        .filter(col("entry") != col("match"))
        .distinct()
    )


def find_variant_edges(names: DataFrame, customers: DataFrame) -> DataFrame:
    """Return edges between similar names that share a merchant code and pass a usage check.

    Distinct merchants can also differ by one letter, but they rarely share a customer, and neither
    is a low-frequency variant of the other. For truncations the rare variant must be the shorter
    name; for trailing notes it must be the longer one.
    """
    is_rare_variant = col("match.transactions") >= VARIANT_USAGE_RATIO * col(
        "entry.transactions"
    )
    candidates = materialize(
        _find_match_candidates(names).select(
            least("entry", "match")["node"].alias("rarer"),
            greatest("entry", "match")["node"].alias("commoner"),
            is_rare_variant.alias("is_stray"),
        )
    )
    ambiguous_pairs = candidates.filter(~col("is_stray"))
    shared_customer_pairs = join_salted(
        customers.toDF("rarer", "account_id"), ambiguous_pairs, ["rarer"], "inner"
    ).join(
        customers.toDF("commoner", "account_id"),
        ["commoner", "account_id"],
        "left_semi",
    )
    return (
        candidates.filter("is_stray")
        .select("rarer", "commoner")
        .union(shared_customer_pairs.select("rarer", "commoner"))
    )


def resolve_merchant_entities(raw: DataFrame, staged: DataFrame) -> DataFrame:
    """Return ``count_description_usage`` rows with their normalized ``name`` and merchant ``component``."""
    usage = with_normalized_names(materialize(count_description_usage(raw, staged)))
    usage = materialize(usage.withColumn("node", md5("name")))
    names = materialize(
        usage.groupBy("node", "name", "mcc")
        .agg(F.sum("transactions").alias("transactions"), F.min("head").alias("head"))
        .groupBy("node", "name")
        .agg(
            _most_frequent("mcc").alias("mcc"),
            F.sum("transactions").alias("transactions"),
            F.min("head").alias("head"),
        )
    )
    edges = find_variant_edges(names, usage.select("node", "account_id").distinct())
    resolved = join_salted(usage, connected_components(edges), ["node"])
    return resolved.withColumn("component", coalesce("component", "node")).drop(
        "node", "head"
    )


def resolve_merchants(namespace: Namespace, tables: Tables = Tables()) -> Report:
    """Write the merchants table and the alias table that maps each description to its merchant.

    A merchant's canonical name is its most frequent description, and its id is a hash of that
    description's normalized name.
    """
    usage = resolve_merchant_entities(
        namespace.read(tables.raw, RAW_CORE_SCHEMA),
        namespace.read_or_empty(tables.staging, STAGING_SCHEMA),
    )
    usage = materialize(usage)
    spellings = usage.groupBy("component", "name", "description").agg(
        F.sum("transactions").alias("transactions")
    )
    canonical = min_by(
        struct("name", "description"), struct(-col("transactions"), "description")
    )
    entities = spellings.groupBy("component").agg(
        md5(canonical["name"]).alias("merchant_id"),
        trim(canonical["description"]).alias("merchant"),
        count("*").alias("spellings"),
        F.sum("transactions").alias("merchant_transactions"),
    )
    account_counts = usage.groupBy("component").agg(
        count_distinct("account_id").alias("accounts")
    )
    merchants = entities.join(account_counts, "component").drop("component")
    aliases = join_salted(
        spellings, entities, ["component"], "inner", like=usage
    ).select("description", "transactions", *entities.drop("component").columns)
    return build_report(
        "resolve_merchants",
        namespace.replace(tables.merchants, merchants),
        namespace.replace(tables.merchant_aliases, aliases),
    )
