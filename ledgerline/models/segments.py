"""Account segmentation by the distribution of spending across categories."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count_distinct,
    from_json,
    greatest,
    lit,
    min_by,
    sort_array,
    sqrt,
    struct,
    to_json,
)

from ledgerline.functions.money import safe_divide
from ledgerline.operators.skew import join_lookup, join_salted
from ledgerline.operators.spending import is_payment
from ledgerline.operators.timeline import Timeline, running_row_number
from ledgerline.plans.report import Report, build_report
from ledgerline.plans.staging_table import read_staging
from ledgerline.plans.tables import Tables
from ledgerline.runtime import materialize
from ledgerline.schemas import schema
from ledgerline.sources.catalog import Namespace

NUM_SEGMENTS = 5


def build_spending_profiles(staged: DataFrame) -> DataFrame:
    """Compute the amount ``spent`` per account and category, and its ``share`` of the account total."""
    category_spend = (
        staged.filter(is_payment())
        .select("account_id", "trn_id", "category", "amount")
        .distinct()
        .groupBy("account_id", "category")
        .agg((-F.sum("amount")).alias("spent"))
    )
    category_spend = materialize(category_spend)
    totals = category_spend.groupBy("account_id").agg(F.sum("spent").alias("total"))
    return join_salted(category_spend, totals, ["account_id"], "inner").select(
        *category_spend.columns, safe_divide("spent", "total").alias("share")
    )


def cluster_accounts(profiles: DataFrame, segments: int = NUM_SEGMENTS) -> DataFrame:
    """Assign each account a ``segment`` using k-means on sparse vectors with one feature per category."""
    categories = materialize(profiles.select("category").distinct())
    if not (num_features := categories.count()):
        return profiles.select("account_id", lit(0).alias("segment"))

    category_index = materialize(
        Timeline(categories, [], ["category"]).scan(
            categories, number=running_row_number()
        )
    )
    entries = sort_array(
        collect_list(struct((col("number") - 1).alias("index"), "share"))
    )
    # Spark SQL can only build a sparse vector by parsing the fields of its internal representation.
    vector_struct = struct(
        lit(0).alias("type"),
        lit(num_features).alias("size"),
        entries["index"].alias("indices"),
        entries["share"].alias("values"),
    )
    features = from_json(
        to_json(struct(vector_struct.alias("vector"))), schema(vector=VectorUDT())
    )["vector"]
    indexed_profiles = join_lookup(profiles, category_index, ["category"], "inner")
    vectors = materialize(
        indexed_profiles.groupBy("account_id").agg(features.alias("features"))
    )
    model = KMeans(
        k=segments, seed=0, maxIter=100, tol=1e-3, predictionCol="segment"
    ).fit(vectors)
    return model.transform(vectors).select("account_id", "segment")


def compute_mean_profiles(members: DataFrame) -> DataFrame:
    """Compute each segment's number of ``accounts`` and the ``mean_share`` of each category it uses."""
    segment_sizes = members.groupBy("segment").agg(
        count_distinct("account_id").alias("accounts")
    )
    share_sums = members.groupBy("segment", "category").agg(F.sum("share").alias("sum"))
    return share_sums.join(broadcast(segment_sizes), "segment").select(
        "segment",
        "accounts",
        "category",
        (col("sum") / col("accounts")).alias("mean_share"),
    )


def describe_members(members: DataFrame, centroids: DataFrame) -> DataFrame:
    """Return each account's top category and Euclidean distance from its segment's centroid.

    The squared distance is the centroid's squared norm plus one term per category that the account
    uses, so unused categories need no rows.
    """
    share, mean = col("share"), col("mean_share")
    squared_norms = centroids.groupBy("segment").agg(
        F.sum(mean * mean).alias("squared_length")
    )
    accounts = (
        join_lookup(members, centroids, ["segment", "category"])
        .groupBy("account_id", "segment")
        .agg(
            min_by("category", struct(-col("spent"), "category")).alias("top_category"),
            F.sum(share * (share - 2 * mean)).alias("own_terms"),
        )
    )
    distance = sqrt(greatest(col("squared_length") + col("own_terms"), lit(0.0)))
    return accounts.join(broadcast(squared_norms), "segment").select(
        "account_id", "top_category", "segment", distance.alias("distance")
    )


def segment_accounts(
    namespace: Namespace, segments: int = NUM_SEGMENTS, tables: Tables = Tables()
) -> Report:
    """Write each segment's size and mean profile, and the segment of each account with payments."""
    profiles = build_spending_profiles(read_staging(namespace, tables))
    members = materialize(
        join_salted(
            profiles, cluster_accounts(profiles, segments), ["account_id"], "inner"
        )
    )
    segments_write = namespace.replace(tables.segments, compute_mean_profiles(members))
    accounts = describe_members(members, namespace.read(tables.segments))
    return build_report(
        "segment_accounts",
        segments_write,
        namespace.replace(tables.account_segments, accounts),
    )
