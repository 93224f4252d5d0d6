"""Maintain the code dictionary and rule dimension tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, lit

from ledgerline.functions.csv_text import SEPARATOR
from ledgerline.functions.times import resolve_as_of, to_utc_datetime
from ledgerline.operators import dimensions, rules
from ledgerline.operators.dimensions import ENGLISH_KIND, KINDS, UKRAINIAN_KIND
from ledgerline.plans.report import Report, build_report
from ledgerline.plans.staging_table import read_staging
from ledgerline.plans.tables import Tables
from ledgerline.runtime import materialize, run_concurrently
from ledgerline.schemas import (
    TIMESTAMP_NTZ,
    DICTIONARY_SCHEMA,
    DIMENSION_FILES_SCHEMA,
    RULES_SCHEMA,
    empty_frame,
)
from ledgerline.sources.catalog import Load, Namespace

_FILE_KIND_BY_LANGUAGE = {"en": ENGLISH_KIND, "ua": UKRAINIAN_KIND}


def land_edition(
    namespace: Namespace,
    documents: DataFrame,
    as_of: int | None = None,
    tables: Tables = Tables(),
) -> Report:
    """Append ``(kind, body)`` documents to the dimension files as version ``as_of`` (default: now)."""
    as_of = resolve_as_of(as_of)
    existing_df = namespace.read_or_empty(
        tables.dimension_files, DIMENSION_FILES_SCHEMA
    )
    max_file_id = existing_df.agg(F.max("file_id")).first()[0] or 0
    files_df = documents.withColumns(
        {
            "file_id": array_position(lit(list(KINDS)), col("kind")) + max_file_id,
            "fetched_at": to_utc_datetime(lit(as_of)),
        }
    ).select(*DIMENSION_FILES_SCHEMA.names)
    return build_report(
        "land_edition",
        namespace.append(tables.dimension_files, files_df, f"edition-{as_of}"),
    )


def refresh_dimensions(namespace: Namespace, tables: Tables = Tables()) -> Report:
    """Overwrite both dictionaries and the rules from the latest fully valid version.

    All three files must pass validation before any dimension is overwritten. Each run overwrites all
    three tables, so rerunning after an interruption leaves them on the same version. If no version
    is valid, existing rows are kept and missing tables are created empty.
    """
    spark = namespace.spark
    files_df = namespace.read(tables.dimension_files, DIMENSION_FILES_SCHEMA)
    validation_df = materialize(dimensions.validate_file_versions(files_df))
    is_valid = col("reason").isNull()
    rejected_load = namespace.replace(
        tables.rejected_editions, validation_df.filter(~is_valid)
    )
    latest_version = (
        validation_df.filter(is_valid)
        .agg(F.max("fetched_at").cast("string"))
        .first()[0]
    )

    if latest_version is None:
        table_schemas = {
            tables.dictionary_en: DICTIONARY_SCHEMA,
            tables.dictionary_ua: DICTIONARY_SCHEMA,
            tables.rules: RULES_SCHEMA,
        }
        empty_table_loads = (
            namespace.replace(table, empty_frame(spark, schema))
            for table, schema in table_schemas.items()
            if not namespace.exists(table)
        )
        return build_report(
            "refresh_dimensions", rejected_load, *empty_table_loads, edition=None
        )

    latest_files_df = files_df.filter(
        col("fetched_at") == lit(latest_version).cast(TIMESTAMP_NTZ)
    )
    loads = run_concurrently(
        spark,
        lambda: _replace_dictionary(namespace, latest_files_df, "en", tables),
        lambda: _replace_dictionary(namespace, latest_files_df, "ua", tables),
        lambda: namespace.replace(
            tables.rules,
            dimensions.parse_rule_rows(latest_files_df).select(*RULES_SCHEMA.names),
        ),
        lambda: namespace.replace(
            tables.unreadable_rule_cells,
            dimensions.find_unparseable_cells(latest_files_df),
        ),
    )
    return build_report(
        "refresh_dimensions", rejected_load, *loads, edition=latest_version
    )


def refresh_dictionary(
    namespace: Namespace, language: str, tables: Tables = Tables()
) -> Report:
    """Overwrite one dictionary from its latest valid file, ignoring the other files in that version."""
    files_df = namespace.read(tables.dimension_files, DIMENSION_FILES_SCHEMA)
    latest_file_df = materialize(
        dimensions.get_latest_valid_file(files_df, _FILE_KIND_BY_LANGUAGE[language])
    )
    if namespace.exists(tables.dictionary(language)) and latest_file_df.isEmpty():
        return build_report("refresh_dictionary")
    return build_report(
        "refresh_dictionary",
        _replace_dictionary(namespace, latest_file_df, language, tables),
    )


def _replace_dictionary(
    namespace: Namespace, files_df: DataFrame, language: str, tables: Tables
) -> Load:
    dictionary_df = dimensions.parse_dictionary_rows(
        files_df.filter(col("kind") == _FILE_KIND_BY_LANGUAGE[language])
    )
    return namespace.replace(
        tables.dictionary(language), dictionary_df.select(*DICTIONARY_SCHEMA.names)
    )


def check_dictionary_files(namespace: Namespace, tables: Tables = Tables()) -> Report:
    """Record every downloaded dictionary that fails validation, with the rejection reason."""
    invalid_df = dimensions.find_invalid_files(
        namespace.read(tables.dimension_files, DIMENSION_FILES_SCHEMA)
    )
    return build_report(
        "check_dictionary_files", namespace.replace(tables.rejected_files, invalid_df)
    )


def check_rule_files(namespace: Namespace, tables: Tables = Tables()) -> Report:
    """Record every unparseable code and flag in the downloaded rule files."""
    unparseable_df = dimensions.find_unparseable_cells(
        namespace.read(tables.dimension_files, DIMENSION_FILES_SCHEMA)
    )
    return build_report(
        "check_rule_files",
        namespace.replace(tables.unreadable_rule_cells, unparseable_df),
    )


def record_rule_history(namespace: Namespace, tables: Tables = Tables()) -> Report:
    """Record each rule's effective period, since overwriting the rules table discards its history."""
    files_df = namespace.read(tables.dimension_files, DIMENSION_FILES_SCHEMA)
    history_df = rules.rule_history(files_df, namespace.read(tables.raw))
    return build_report(
        "record_rule_history", namespace.replace(tables.rule_history, history_df)
    )


def propose_rules(
    namespace: Namespace, folder: str, tables: Tables = Tables()
) -> Report:
    """Store rules suggested by manual categorization and export them as a rules file in a new folder."""
    proposals_df = rules.suggest_rules(
        read_staging(namespace, tables), namespace.read(tables.rules, RULES_SCHEMA)
    )
    load = namespace.replace(tables.proposed_rules, proposals_df)
    write_rules_file(namespace.read(tables.proposed_rules), folder)
    return build_report("propose_rules", load, folder=folder)


def write_rules_file(proposals_df: DataFrame, folder: str) -> None:
    """Write ``(mcc, category)`` proposals to a new folder as a single CSV that a refresh can read.

    There is at most one proposal per merchant code, so the file is small.
    """
    comment_col = lit("Suggested").alias("comment")
    review_flag_col = lit(False).alias("handle_marker")
    output_df = proposals_df.select("mcc", "category", comment_col, review_flag_col)
    output_df.repartition(1).sortWithinPartitions("mcc").write.csv(
        folder,
        sep=SEPARATOR,
        header=True,
        escape='"',
        quoteAll=True,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )
