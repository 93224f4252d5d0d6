"""Match related transactions: duplicate charges, recurring payments, refunds and transfer legs.

Each transaction is compared only with its neighbours in time, which avoids generating all pairs
within a group.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    floor,
    last,
    least,
    lit,
    sequence,
    struct,
    when,
)

from ledgerline.functions.columns import latest_first_key
from ledgerline.functions.money import major_units
from ledgerline.functions.times import DAY, HOUR
from ledgerline.operators.graph import connected_components
from ledgerline.operators.skew import join_salted
from ledgerline.operators.spending import is_payment
from ledgerline.operators.timeline import Timeline, running_min, running_sum
from ledgerline.operators.versions import TRANSACTION_KEYS, current_transactions
from ledgerline.runtime import materialize

_CHARGE_KEY = ["account_id", "description", "amount"]
_TRANSFER_KEY = ["payer", "payee", "debit"]


def _with_previous_charge(raw: DataFrame) -> tuple[Timeline, DataFrame]:
    """Return the timeline and payments with their ``previous`` matching charge and ``seconds_apart``."""
    is_eligible = is_payment() & col("description").isNotNull()
    timeline = Timeline(raw.filter(is_eligible), _CHARGE_KEY, ["time", "id"])
    payments = current_transactions(raw, "time", "description", "amount").filter(
        is_eligible
    )
    charges = timeline.scan(payments, previous=timeline.previous())
    return timeline, charges.withColumn(
        "seconds_apart", col("time") - col("previous.time")
    )


def double_charges(raw: DataFrame, within_seconds: int = 120) -> DataFrame:
    """Find payments made at most ``within_seconds`` after a matching charge with a different id."""
    _, charges = _with_previous_charge(raw)
    return charges.filter(col("seconds_apart") <= within_seconds).select(
        *TRANSACTION_KEYS,
        col("previous.id").alias("previous_id"),
        "seconds_apart",
        major_units("amount").alias("amount"),
    )


def recurring_payments(
    raw: DataFrame, days_apart: tuple[int, int] = (26, 35), least_payments: int = 3
) -> DataFrame:
    """Detect subscriptions: series of equal payments to one merchant, roughly monthly by default."""
    timeline, charges = _with_previous_charge(raw)
    is_same_series = col("seconds_apart").between(
        days_apart[0] * DAY, days_apart[1] * DAY
    )
    return (
        timeline.scan(charges, series=running_sum(when(is_same_series, 0).otherwise(1)))
        .groupBy(*_CHARGE_KEY, "series")
        .agg(
            F.min("time").alias("first_unix"),
            F.max("time").alias("last_unix"),
            count("*").alias("payments"),
        )
        .filter(col("payments") >= least_payments)
        .withColumn("amount", major_units("amount"))
        .drop("series")
    )


def _get_transfer_legs(transactions: DataFrame) -> DataFrame:
    """Return non-zero transactions with ``is_debit`` and the negated absolute amount as ``debit``."""
    debit = when(is_payment(), col("amount")).otherwise(-col("amount"))
    nonzero_transactions = transactions.filter(col("amount") != 0)
    return nonzero_transactions.withColumns({"is_debit": is_payment(), "debit": debit})


def match_refunds(raw: DataFrame, within_seconds: int = 90 * DAY) -> DataFrame:
    """Match each refund to the latest earlier purchase with the same description and amount."""
    has_description = col("description").isNotNull()
    latest = current_transactions(raw, "time", "description", "amount")
    # Refunds sort first within a second, so they only match strictly earlier purchases.
    timeline = Timeline(
        _get_transfer_legs(raw.filter(has_description)),
        ["account_id", "description", "debit"],
        ["time", "is_debit", "id"],
    )
    with_purchase = timeline.scan(
        _get_transfer_legs(latest.filter(has_description)),
        purchase=running_min(when(col("is_debit"), latest_first_key("time", "id"))),
    )
    refunds = with_purchase.filter(~col("is_debit")).select(
        "account_id",
        col("id").alias("refund_id"),
        col("purchase.id").alias("purchase_id"),
        (col("time") - col("purchase.time")).alias("seconds_apart"),
        major_units("amount").alias("amount"),
    )
    return refunds.filter(col("seconds_apart") <= within_seconds)


def _match_mutual_nearest(legs: DataFrame, within_seconds: int) -> DataFrame:
    """Return outgoing legs with the ``incoming_id`` of their mutual nearest neighbour in time.

    Ties go to the smallest id, so legs are first deduplicated to one per side and second. They are
    then bucketed into time blocks that overlap by the tolerance, which bounds the time span of each
    window partition even for very active account pairs.
    """
    is_outgoing = col("is_debit")
    time = col("time")
    block_seconds = max(6 * HOUR, 2 * within_seconds)
    block_ids = sequence(
        floor((time - within_seconds) / block_seconds),
        floor((time + within_seconds) / block_seconds),
    )
    bucketed_legs = (
        legs.groupBy(
            when(is_outgoing, col("account_id"))
            .otherwise(col("counteraccount"))
            .alias("payer"),
            when(is_outgoing, col("counteraccount"))
            .otherwise(col("account_id"))
            .alias("payee"),
            "debit",
            "time",
            "is_debit",
        )
        .agg(F.min("id").alias("id"))
        .withColumn("block", explode(block_ids))
    )

    block_window = Window.partitionBy(*_TRANSFER_KEY, "block")
    leg = struct("time", "id")
    neighbours = []
    for window in (block_window.orderBy(time), block_window.orderBy(time.desc())):
        opposite_leg = when(
            is_outgoing, last(when(~is_outgoing, leg), True).over(window)
        ).otherwise(last(when(is_outgoing, leg), True).over(window))
        time_diff = F.abs(opposite_leg["time"] - time)
        neighbours.append(
            when(
                time_diff <= within_seconds,
                struct(time_diff, opposite_leg["id"].alias("id")),
            )
        )

    nearest_matches = bucketed_legs.withColumn(
        "chosen", least(*neighbours)["id"]
    ).filter((col("block") == floor(time / block_seconds)) & col("chosen").isNotNull())
    pairs = nearest_matches.groupBy(
        col("payer").alias("account_id"),
        when(is_outgoing, col("id")).otherwise(col("chosen")).alias("id"),
        when(is_outgoing, col("chosen")).otherwise(col("id")).alias("incoming_id"),
    )
    return pairs.count().filter(col("count") == 2).drop("count")


def match_transfers(
    raw: DataFrame, cursors: DataFrame, within_seconds: int = 300
) -> DataFrame:
    """Match each outgoing transfer to its incoming leg, if any, and flag same-owner transfers."""
    is_transfer = col("counteraccount") != col("account_id")
    latest = current_transactions(raw, "time", "amount", "counteraccount")
    legs = materialize(_get_transfer_legs(latest.filter(is_transfer)))
    outgoing = legs.filter("is_debit")

    transfers = outgoing.join(
        _match_mutual_nearest(legs, within_seconds), list(TRANSACTION_KEYS), "left"
    )
    owners = cursors.select("account_id", "owner_id")
    for join_key, owner_col in (
        ("account_id", "payer_owner"),
        ("counteraccount", "payee_owner"),
    ):
        transfers = join_salted(
            transfers, owners.toDF(join_key, owner_col), [join_key], like=outgoing
        )
    return transfers.select(
        *TRANSACTION_KEYS,
        "counteraccount",
        major_units("amount").alias("amount"),
        "incoming_id",
        (col("payer_owner") == col("payee_owner")).eqNullSafe(True).alias("same_owner"),
    )


def transfer_networks(raw: DataFrame) -> DataFrame:
    """Group accounts into networks connected by transfers, each identified by its smallest account id."""
    edges = raw.select("account_id", "counteraccount")
    accounts = (
        edges.select(explode(array(*edges.columns)).alias("node")).dropna().distinct()
    )
    components = connected_components(edges)
    networks = components.groupBy("component").agg(
        F.min("node").alias("network_id"), count("*").alias("network_size")
    )
    return accounts.join(
        join_salted(components, networks, ["component"]), "node", "left"
    ).select(
        col("node").alias("account_id"),
        coalesce("network_id", "node").alias("network_id"),
        coalesce("network_size", lit(1)).alias("network_size"),
    )
