"""Rule and dictionary maintenance: version history, coverage and change impact analysis."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    greatest,
    lead,
    lit,
    max_by,
    min_by,
    row_number,
    struct,
    when,
)

from ledgerline.functions.columns import coalesce_zero, quoted
from ledgerline.functions.money import major_units, total
from ledgerline.functions.text import code_number, mcc_to_string
from ledgerline.operators.dimensions import (
    ENGLISH_KIND,
    RULES_KIND,
    parse_dictionary_rows,
    get_latest_valid_file,
    parse_rule_rows,
)
from ledgerline.operators.review import is_pending, is_reviewed
from ledgerline.operators.skew import join_lookup
from ledgerline.operators.staging import RULE_DEFAULTS, join_rules, rule_defaults
from ledgerline.operators.versions import current_transactions
from ledgerline.runtime import materialize
from ledgerline.schemas import RULES_SCHEMA


def reapply_rules_to_pending(staged: DataFrame, rules: DataFrame) -> DataFrame:
    """Apply the current MCC rules to pending rows and flag changed rows as ``restated``.

    Rows that are not pending, or whose MCC has conflicting rules, are left unchanged.
    """
    outcome = struct(*RULE_DEFAULTS)
    unambiguous_rules = (
        rules.withColumns(rule_defaults())
        .groupBy("mcc")
        .agg(when(F.min(outcome) == F.max(outcome), F.min(outcome)).alias("rule"))
        .select(
            "mcc", *(col("rule")[name].alias(f"new_{name}") for name in RULE_DEFAULTS)
        )
    )
    updates = {
        name: coalesce(when(is_pending(), col(f"new_{name}")), name)
        for name in RULE_DEFAULTS
    }
    is_restated = (
        struct(*(value.alias(name) for name, value in updates.items())) != outcome
    )
    joined = join_lookup(staged, unambiguous_rules, ["mcc"])
    return joined.withColumns({**updates, "restated": is_restated}).select(
        *map(quoted, staged.columns), "restated"
    )


def _build_rule_versions(files: DataFrame) -> DataFrame:
    """Assign each rules file a version number, starting at 1, and a validity interval.

    The window stays small because it has one row per download, not per rule or transaction.
    """
    version_window = Window.partitionBy("kind").orderBy("fetched_at", "file_id")
    return files.filter(col("kind") == RULES_KIND).select(
        "file_id",
        row_number().over(version_window).alias("edition"),
        col("fetched_at").alias("valid_from"),
        lead("fetched_at").over(version_window).alias("valid_to"),
    )


def _with_rule_version(raw: DataFrame, versions: DataFrame) -> DataFrame:
    """Add the ``edition`` and ``rules_file_id`` in effect at ``loaded_at``, or 0 and null if none.

    The versions are collected in a scalar subquery, so this as-of lookup does not shuffle ``raw``.
    """
    all_versions = versions.agg(
        collect_list(struct("edition", "valid_from", "file_id"))
    ).scalar()
    eligible_versions = F.filter(
        "calendar", lambda version: version["valid_from"] <= col("loaded_at")
    )
    versioned = raw.withColumn("calendar", all_versions).withColumn(
        "in_force", array_max(eligible_versions)
    )
    return versioned.select(
        *raw.columns,
        coalesce_zero("in_force.edition").alias("edition"),
        col("in_force.file_id").alias("rules_file_id"),
    )


def categorize_as_loaded(
    raw: DataFrame, files: DataFrame, rules: DataFrame
) -> DataFrame:
    """Categorise each raw row using the rules in effect when it was loaded.

    The stored ``rules`` apply before the first file. An unmatched MCC never falls back to older rules.
    """
    versions = _build_rule_versions(files)
    downloaded_rules = (
        parse_rule_rows(files)
        .join(versions, "file_id")
        .select("edition", *RULES_SCHEMA.names)
    )
    all_rules = materialize(
        downloaded_rules.union(rules.select(lit(0), *RULES_SCHEMA.names))
    )
    versioned = _with_rule_version(
        raw.select("account_id", "id", "loaded_at", "originalmcc"), versions
    )
    return join_rules(versioned, all_rules, "edition").select(
        "account_id",
        col("id").alias("trn_id"),
        "loaded_at",
        col("originalmcc").alias("mcc"),
        "rules_file_id",
        *(value.alias(name) for name, value in rule_defaults().items()),
    )


def rule_history(files: DataFrame, raw: DataFrame) -> DataFrame:
    """Return each rule's contiguous validity intervals and the number of raw rows it covered in each."""
    versions = _build_rule_versions(files)
    raw_counts = (
        _with_rule_version(
            raw.select(col("originalmcc").alias("mcc"), "loaded_at"), versions
        )
        .groupBy("edition", "mcc")
        .agg(count("*").alias("raw_rows"))
    )
    # Gaps and islands: the version number minus the row number is constant across consecutive versions.
    island_id = col("edition") - row_number().over(
        Window.partitionBy(*RULES_SCHEMA.names).orderBy("edition")
    )
    return (
        parse_rule_rows(files)
        .filter(col("mcc").isNotNull())
        .distinct()
        .join(versions, "file_id")
        .join(raw_counts, ["edition", "mcc"], "left")
        .withColumn("run", island_id)
        .groupBy(*RULES_SCHEMA.names, "run")
        .agg(
            F.min("valid_from").alias("valid_from"),
            max_by("valid_to", "edition").alias("valid_to"),
            coalesce_zero(F.sum("raw_rows")).alias("raw_rows"),
        )
        .drop("run")
    )


def rule_change_impact(raw: DataFrame, rules: DataFrame, files: DataFrame) -> DataFrame:
    """Summarise how the latest valid rules file would change transaction categories and review status.

    An MCC with multiple rules gets the minimum category and is pending if any rule requires review.
    """
    transactions = current_transactions(raw, "originalmcc", "amount")
    rule_columns = rule_defaults()
    latest_rules = materialize(
        parse_rule_rows(get_latest_valid_file(files, RULES_KIND))
    )
    for prefix, rule_set in (("old", rules), ("new", latest_rules)):
        category_col = f"{prefix}_category"
        pending_col = f"{prefix}_pending"
        outcomes = rule_set.groupBy(col("mcc").alias("originalmcc")).agg(
            F.min(rule_columns["category"]).alias(category_col),
            bool_or(rule_columns["handle_marker"]).alias(pending_col),
        )
        transactions = join_lookup(transactions, outcomes, ["originalmcc"]).fillna(
            {
                category_col: RULE_DEFAULTS["category"],
                pending_col: RULE_DEFAULTS["handle_marker"],
            }
        )
    return transactions.groupBy(
        "old_category", "old_pending", "new_category", "new_pending"
    ).agg(
        count("*").alias("transactions"),
        count_distinct("account_id").alias("accounts"),
        total(major_units("amount")).alias("amount"),
    )


def dictionary_change_impact(
    raw: DataFrame, dictionary: DataFrame, files: DataFrame, kind: str = ENGLISH_KIND
) -> DataFrame:
    """Return the MCCs ``added``, ``dropped`` or ``changed`` by the latest valid file, with usage counts.

    Only the two descriptions used in staging are compared. As in staging, MCCs are joined to raw rows
    as unpadded strings. Without a valid file a refresh is a no-op, so the result is empty.
    """
    latest_file = materialize(get_latest_valid_file(files, kind))
    new_entries = parse_dictionary_rows(latest_file)
    entries = (
        dictionary.filter(lit(not latest_file.isEmpty()))
        .withColumn("is_new", lit(False))
        .unionByName(
            new_entries.withColumn("is_new", lit(True)), allowMissingColumns=True
        )
    )
    in_old, in_new = col("was"), col("stays")
    change_type = (
        when(~bool_or(in_old), "added")
        .when(~bool_or(in_new), "dropped")
        .when(bool_or(in_old != in_new), "changed")
    )
    changes = (
        entries.groupBy("mcc", "group_description", "short_description")
        .agg(bool_or(~col("is_new")).alias("was"), bool_or("is_new").alias("stays"))
        .groupBy("mcc")
        .agg(change_type.alias("change"))
        .filter(col("change").isNotNull())
    )
    return changes.join(
        _count_mcc_usage(raw).withColumn("mcc", mcc_to_string("mcc")), "mcc", "left"
    ).fillna(0)


def _count_mcc_usage(raw: DataFrame) -> DataFrame:
    return (
        raw.filter(col("originalmcc").isNotNull())
        .groupBy(col("originalmcc").alias("mcc"))
        .agg(
            count("*").alias("raw_rows"), count_distinct("account_id").alias("accounts")
        )
    )


def code_coverage(raw: DataFrame, dictionary: DataFrame, rules: DataFrame) -> DataFrame:
    """Count the dictionary matches, rule matches and resulting staged rows for each MCC in use."""
    entry_counts = (
        dictionary.select(
            col("mcc").alias("written"), col("mcc").try_cast("long").alias("mcc")
        )
        .groupBy("mcc")
        .agg(
            count_if(col("written") == mcc_to_string("mcc")).alias("text_matches"),
            count(code_number("written")).alias("numeric_matches"),
        )
    )
    rule_counts = rules.groupBy("mcc").agg(count("*").alias("rule_matches"))
    join_fanout = greatest("text_matches", lit(1)) * greatest("rule_matches", lit(1))
    coverage = (
        _count_mcc_usage(raw)
        .join(entry_counts, "mcc", "left")
        .join(rule_counts, "mcc", "left")
        .fillna(0)
    )
    return coverage.withColumn("staged_rows", col("raw_rows") * join_fanout)


def suggest_rules(
    staged: DataFrame,
    rules: DataFrame,
    min_votes: int = 5,
    min_agreement_percent: int = 80,
) -> DataFrame:
    """Suggest rules for MCCs where reviewers agree on a category, and compare them with existing rules.

    ``status`` is ``new`` if the MCC has no rule, ``in_place`` if all of its rules already assign that
    category without review, and ``change`` otherwise.
    """
    votes = staged.filter(is_reviewed() & col("mcc").isNotNull()).select(
        "trn_id", "mcc", "category"
    )
    suggestions = (
        votes.distinct()
        .groupBy("mcc", "category")
        .count()
        .groupBy("mcc")
        .agg(
            min_by("category", struct(-col("count"), "category")).alias("category"),
            F.sum("count").alias("votes"),
            F.max("count").alias("agreeing"),
        )
        .filter(col("votes") >= min_votes)
        .filter(100 * col("agreeing") >= min_agreement_percent * col("votes"))
    )
    auto_category = when(~col("handle_marker"), col("category"))
    rules_agree = (count(auto_category) == count("*")) & (
        F.min(auto_category) == F.max(auto_category)
    )
    rule_summary = rules.groupBy("mcc").agg(
        count("*").alias("rules"),
        when(rules_agree, F.min(auto_category)).alias("automatic"),
    )
    status = (
        when(col("rules").isNull(), "new")
        .when(col("automatic") == col("category"), "in_place")
        .otherwise("change")
    )
    return suggestions.join(rule_summary, "mcc", "left").select(
        *suggestions.columns, status.alias("status")
    )
