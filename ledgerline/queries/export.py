"""Helpers for loading tables from a ledger export."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ledgerline.plans.tables import Tables
from ledgerline.runtime import run_concurrently
from ledgerline.sources.catalog import Namespace
from ledgerline.sources.files import get_export_path, is_exported, read_exported_table

TABLES = Tables()
# Default as-of time for queries on an export: 2025-04-20 UTC.
AS_OF = 1745107200


def read(spark: SparkSession, folder: str, *table_names: str) -> list[DataFrame]:
    """Read the named tables from an export, in the order given."""
    return [read_exported_table(spark, folder, name) for name in table_names]


def create_scratch_namespace(
    spark: SparkSession,
    folder: str,
    reads: Sequence[str] = (),
    appends_to: Sequence[str] = (),
) -> Namespace:
    """Create a scratch namespace with shallow copies of the given exported tables.

    The copies can share the export's data files because every write goes to a new directory. Jobs
    may read or overwrite any of the tables, and append to those in ``appends_to``. Tables missing
    from the export are skipped.
    """
    namespace = Namespace.scratch(spark)
    namespace.create()
    loaders = dict.fromkeys(reads, namespace.attach) | dict.fromkeys(
        appends_to, namespace.clone
    )
    table_names = [name for name in loaders if is_exported(spark, folder, name)]
    run_concurrently(
        spark,
        *(
            partial(loaders[name], name, get_export_path(folder, name))
            for name in table_names
        )
    )
    return namespace
