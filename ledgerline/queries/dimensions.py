"""Queries over the MCC dictionaries and categorization rules."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from ledgerline.functions.text import mcc_to_string
from ledgerline.operators import dimensions, rules
from ledgerline.operators.statements import union_batches
from ledgerline.plans import dimensions as jobs
from ledgerline.queries.export import TABLES, read, create_scratch_namespace
from ledgerline.runtime import scratch_folder


def flatten_mcc(spark: SparkSession, folder: str) -> DataFrame:
    """Return the records of all valid downloaded dictionaries. Invalid files are recorded with a reason."""
    namespace = create_scratch_namespace(spark, folder, reads=[TABLES.dimension_files])
    jobs.check_dictionary_files(namespace)
    return dimensions.parse_dictionary_rows(namespace.read(TABLES.dimension_files))


def rules_csv_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Return the records of all downloaded rules files. Unparseable codes and flags are recorded."""
    namespace = create_scratch_namespace(spark, folder, reads=[TABLES.dimension_files])
    jobs.check_rule_files(namespace)
    return dimensions.parse_rule_rows(namespace.read(TABLES.dimension_files))


def refresh_dimensions(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh both dictionaries and the rules, and return all rows tagged with their table name."""
    namespace = create_scratch_namespace(
        spark, folder, [TABLES.dimension_files, TABLES.dictionary_en, TABLES.rules]
    )
    jobs.refresh_dimensions(namespace)
    dimension_dfs = (
        namespace.read(name)
        .withColumn("mcc", mcc_to_string("mcc"))
        .select(lit(name).alias("table_name"), "*")
        for name in (TABLES.dictionary_en, TABLES.dictionary_ua, TABLES.rules)
    )
    return union_batches(*dimension_dfs)


def stage_with_rules_in_force(spark: SparkSession, folder: str) -> DataFrame:
    """Categorize each raw row using the rules in effect at its load time."""
    return rules.categorize_as_loaded(
        *read(spark, folder, TABLES.raw, TABLES.dimension_files, TABLES.rules)
    )


def rule_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return each rule's effective period and the number of raw rows it applied to."""
    namespace = create_scratch_namespace(
        spark, folder, reads=[TABLES.dimension_files, TABLES.raw]
    )
    jobs.record_rule_history(namespace)
    return namespace.read(TABLES.rule_history)


def rule_change_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Report how the latest rules file would recategorize transactions compared with the stored rules."""
    return rules.rule_change_impact(
        *read(spark, folder, TABLES.raw, TABLES.rules, TABLES.dimension_files)
    )


def dictionary_change_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Return the MCCs that differ between the latest valid English dictionary and the stored one."""
    raw_df, dictionary_df, files_df = read(
        spark, folder, TABLES.raw, TABLES.dictionary_en, TABLES.dimension_files
    )
    return rules.dictionary_change_impact(raw_df, dictionary_df, files_df)


def code_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Report dictionary and rule coverage for each MCC in use, including missing and duplicate entries."""
    return rules.code_coverage(
        *read(spark, folder, TABLES.raw, TABLES.dictionary_en, TABLES.rules)
    )


def suggest_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Suggest rules for MCCs on which reviewers agree, and also export them as a rules file."""
    namespace = create_scratch_namespace(
        spark, folder, reads=[TABLES.staging, TABLES.rules]
    )
    jobs.propose_rules(namespace, scratch_folder(spark, "proposed-rules"))
    return namespace.read(TABLES.proposed_rules)
