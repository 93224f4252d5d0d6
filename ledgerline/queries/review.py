"""Queries for the review queue, review decisions and transaction edits."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from ledgerline.functions.columns import column_or_null, coalesce_zero
from ledgerline.operators import edits, review, review_activity
from ledgerline.plans import review as jobs
from ledgerline.plans.staging_table import publish_staging_view, read_staging
from ledgerline.queries.export import TABLES, read, create_scratch_namespace
from ledgerline.schemas import INT, STAGING_SCHEMA


def oldest_pending(spark: SparkSession, folder: str) -> DataFrame:
    """Return each account's oldest transaction pending review."""
    staged = read_staging(
        create_scratch_namespace(spark, folder, reads=[TABLES.staging])
    )
    return review.oldest_pending(staged).drop("trn_unix")


def category_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Rank each account's categories from most to least used."""
    return review.category_ranking(
        read_staging(create_scratch_namespace(spark, folder, reads=[TABLES.staging]))
    )


def review_queue(spark: SparkSession, folder: str) -> DataFrame:
    """Return each account's full review queue, ranked oldest first, with a notification message per row."""
    return review.review_queue(*read(spark, folder, TABLES.staging))


def decode_review_replies(spark: SparkSession, folder: str) -> DataFrame:
    """Decode review replies (button presses) into edit log entries."""
    namespace = create_scratch_namespace(spark, folder, reads=[TABLES.replies])
    jobs.log_decisions(namespace)
    return namespace.read(TABLES.decision_log).drop("edited_at", "logged_at")


def review_cycle(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all decisions to staging and flag each account's next transaction to review."""
    namespace = create_scratch_namespace(
        spark, folder, reads=[TABLES.staging, TABLES.replies]
    )
    jobs.review_cycle(namespace)
    return review.flag_next_item(
        read_staging(namespace), namespace.read(TABLES.next_reviews)
    )


def validate_patches(spark: SparkSession, folder: str) -> DataFrame:
    """Return each patch's validation result, read back from the patch log and the quarantine table."""
    namespace = create_scratch_namespace(spark, folder, reads=[TABLES.patches])
    jobs.log_patches(namespace)
    rejected = namespace.read(TABLES.rejected_patches).select(
        "seq", "trn_id", "verdict"
    )
    return rejected.union(
        namespace.read(TABLES.patch_log).select("seq", "trn_id", lit(edits.VALID))
    )


def apply_patches(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all valid patches to staging, using last-write-wins per column."""
    namespace = create_scratch_namespace(
        spark, folder, reads=[TABLES.staging, TABLES.patches]
    )
    jobs.apply_patches(namespace)
    return read_staging(namespace)


def current_staging_view(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the staging view before logging any patches or decisions, then query it with Spark SQL."""
    namespace = create_scratch_namespace(
        spark, folder, reads=[TABLES.staging, TABLES.replies, TABLES.patches]
    )
    publish_staging_view(namespace)
    jobs.log_patches(namespace)
    jobs.log_decisions(namespace)
    return spark.sql(
        f"SELECT {', '.join(STAGING_SCHEMA.names)}, edited_at FROM {namespace.identifier(TABLES.staging_view)}"
    )


def update_where(spark: SparkSession, folder: str) -> DataFrame:
    """Apply each account's conditional bulk edits to staging and count the edits applied to each row."""
    namespace = create_scratch_namespace(
        spark, folder, reads=[TABLES.staging, TABLES.bulk_edits]
    )
    jobs.apply_bulk_edits(namespace)
    staged = namespace.read(TABLES.staging)
    edit_count = coalesce_zero(column_or_null(staged, "edits_applied", INT))
    return staged.select(*STAGING_SCHEMA.names, edit_count.alias("edits_applied"))


def category_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return the audit trail of category changes."""
    return edits.category_history(
        *read(spark, folder, TABLES.staging, TABLES.replies, TABLES.patches)
    )


def review_backlog(spark: SparkSession, folder: str) -> DataFrame:
    """Count the transactions that entered, left and remained in the review queue each day."""
    return review_activity.backlog(*read(spark, folder, TABLES.staging, TABLES.replies))


def review_turnaround(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize completed reviews and queue wait times for each account."""
    return review_activity.turnaround(
        *read(spark, folder, TABLES.staging, TABLES.replies)
    )


def review_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Sessionize each owner's review replies and count the decisions per session."""
    return review_activity.sessions(*read(spark, folder, TABLES.replies))


def reuse_past_decisions(spark: SparkSession, folder: str) -> DataFrame:
    """For each pending transaction, suggest the category its account last chose for that merchant."""
    return review_activity.precedents(*read(spark, folder, TABLES.staging))
