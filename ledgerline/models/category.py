"""Predict transaction categories from manually reviewed transactions.

The model is a lookup table that maps each feature, such as a merchant category code (MCC), a word or an
account-merchant pair, to its most frequent category and a reliability weight. A prediction is a weighted
vote over the transaction's features. Training takes two aggregations and scoring takes one join, so the
model scales to the billions of features needed to capture per-account behaviour.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    avg,
    bool_or,
    coalesce,
    col,
    concat,
    count,
    create_map,
    explode,
    floor,
    isnotnull,
    lit,
    log2,
    min_by,
    split,
    struct,
    substring_index,
    transform,
    when,
)

from ledgerline.functions.columns import evaluate_once
from ledgerline.functions.text import merchant_name
from ledgerline.operators.review import is_pending, is_reviewed
from ledgerline.operators.skew import join_lookup
from ledgerline.plans.report import Report, build_report
from ledgerline.plans.staging_table import read_staging
from ledgerline.plans.tables import Tables
from ledgerline.sources.catalog import Namespace

# More specific features get higher vote weights. "any" is present on every row and breaks ties.
VOTE_WEIGHTS = {
    "any": 0.01,
    "size": 0.5,
    "code": 1.0,
    "merchant": 1.0,
    "word": 2.0,
    "account_word": 3.0,
    "account_merchant": 3.0,
}
FALLBACK_CATEGORY = "Other"

_TRANSACTION_KEY = ["account_id", "trn_id"]


def _encode_feature(feature_type: str, *values: Column) -> Column:
    """Encode a feature as a pipe-delimited string, or null if any value is null."""
    parts = (part for value in values for part in (lit("|"), value.cast("string")))
    return concat(lit(feature_type), *parts)


def _select_feature_inputs(transactions: DataFrame, *extra_cols: str) -> DataFrame:
    """Select the transaction key, ``extra_cols`` and feature input columns, then deduplicate."""
    return transactions.select(
        *_TRANSACTION_KEY, *extra_cols, "bank_description", "mcc", "amount"
    ).distinct()


def _explode_features(transactions: DataFrame, *extra_cols: str) -> DataFrame:
    """Explode each input row into one row per feature. Features never depend on review columns."""
    account = col("account_id")
    merchant = col("merchant")
    amount = col("amount")
    words = coalesce(array_distinct(split(merchant, " ")), array())
    features = concat(
        array(
            _encode_feature("any"),
            _encode_feature("size", amount < 0, floor(log2(F.abs(amount) + 1))),
            _encode_feature("code", col("mcc")),
            _encode_feature("merchant", merchant),
            _encode_feature("account_merchant", account, merchant),
        ),
        transform(words, lambda word: _encode_feature("word", word)),
        transform(words, lambda word: _encode_feature("account_word", account, word)),
    )
    with_merchant = transactions.withColumn(
        "merchant", evaluate_once(merchant_name("bank_description"))
    )
    return with_merchant.select(
        *_TRANSACTION_KEY,
        *extra_cols,
        explode(array_compact(features)).alias("feature")
    )


def train(labelled: DataFrame) -> DataFrame:
    """Train a ``(feature, label, weight)`` model from rows with a manually assigned ``category``.

    The vote weight scales with the squared share of the most frequent label. A pseudo-count of one
    in the denominator down-weights rare features.
    """
    top_share = F.max("count") / (F.sum("count") + 1)
    weights = create_map(*(lit(item) for pair in VOTE_WEIGHTS.items() for item in pair))
    return (
        _explode_features(_select_feature_inputs(labelled, "category"), "category")
        .groupBy("feature", "category")
        .count()
        .groupBy("feature")
        .agg(
            min_by("category", struct(-col("count"), "category")).alias("label"),
            (top_share * top_share * weights[substring_index("feature", "|", 1)]).alias(
                "weight"
            ),
        )
    )


def predict(transactions: DataFrame, model: DataFrame) -> DataFrame:
    """Return one ``predicted_category`` per transaction, with its smoothed vote share as ``confidence``."""
    votes = join_lookup(
        _explode_features(_select_feature_inputs(transactions)),
        model,
        ["feature"],
        like=_explode_features(transactions),
    )
    # Decimal sums are exact, so ties and predictions are deterministic regardless of partitioning.
    score = F.sum(col("weight").cast("decimal(18,12)")).alias("score")
    top_label = min_by(
        "label", when(isnotnull("label"), struct(-col("score"), "label"))
    )
    confidence = (F.max("score") / (F.sum("score") + lit(1) / 4)).cast("double")
    return (
        votes.groupBy(*_TRANSACTION_KEY, "label")
        .agg(score)
        .groupBy(*_TRANSACTION_KEY)
        .agg(
            coalesce(top_label, lit(FALLBACK_CATEGORY)).alias("predicted_category"),
            coalesce(confidence, lit(0.0)).alias("confidence"),
        )
    )


def evaluate_accuracy(
    predictions: DataFrame, held_out: DataFrame, model: DataFrame
) -> DataFrame:
    """Return one row comparing holdout accuracy with a baseline that predicts each MCC's most common label."""
    mcc_labels = model.filter(col("feature").startswith("code|")).select(
        "feature", "label"
    )
    majority_label = model.filter(col("feature") == "any").agg(F.max("label")).scalar()
    mcc_features = held_out.select(
        *_TRANSACTION_KEY,
        "category",
        _encode_feature("code", col("mcc")).alias("feature")
    )
    labels = (
        join_lookup(mcc_features, mcc_labels, ["feature"])
        .groupBy(*_TRANSACTION_KEY, "category")
        .agg(
            bool_or(
                coalesce("label", majority_label, lit(FALLBACK_CATEGORY))
                == col("category")
            ).alias("by_code")
        )
    )
    outcomes = (
        labels.join(predictions, _TRANSACTION_KEY)
        .groupBy(*_TRANSACTION_KEY)
        .agg(
            bool_or(col("predicted_category") == col("category"))
            .cast("int")
            .alias("right"),
            bool_or("by_code").cast("int").alias("right_by_code"),
        )
    )
    return outcomes.agg(
        count("*").alias("held_out"),
        avg("right").alias("accuracy"),
        avg("right_by_code").alias("baseline_accuracy"),
    )


def predict_categories(
    namespace: Namespace, train_before: int, tables: Tables = Tables()
) -> Report:
    """Train on reviewed transactions dated before ``train_before``, save the model and score all pending ones.

    Reviewed transactions at or after the cutoff are held out, scored and used to report accuracy.
    """
    staged = read_staging(namespace, tables)
    is_before_cutoff = col("trn_unix") < train_before
    is_held_out = is_reviewed() & ~is_before_cutoff
    model_load = namespace.replace(
        tables.category_model, train(staged.filter(is_reviewed() & is_before_cutoff))
    )
    model = namespace.read(tables.category_model)

    to_score = staged.filter(is_pending() | is_held_out)
    holdout_flags = to_score.groupBy(*_TRANSACTION_KEY).agg(
        bool_or(is_held_out).alias("held_out")
    )
    predictions_load = namespace.replace(
        tables.category_predictions,
        holdout_flags.join(predict(to_score, model), _TRANSACTION_KEY),
    )
    metrics = evaluate_accuracy(
        namespace.read(tables.category_predictions), staged.filter(is_held_out), model
    )
    return build_report(
        "predict_categories", model_load, predictions_load, **metrics.first().asDict()
    )
