"""Tests for the command-line interface. The chat replies are synthetic test data."""

import inspect
import json

import pytest

from ledgerline import Tables, cli
from ledgerline.plans.analyses import ANALYSES, EDITED_STAGING
from ledgerline.schemas import STAGING_SCHEMA
from tests.support import (
    populate_tables,
    make_df,
    make_patch,
    reply,
    make_staged_row,
    values,
)


@pytest.fixture
def command(spark, namespace):
    def run_job(job, *options):
        namespace_args = [
            "--namespace",
            namespace.name,
            "--location",
            namespace.location,
        ]
        cli.run(spark, cli.build_parser().parse_args([job, *namespace_args, *options]))

    return run_job


def test_job_accepts_options_and_prints_report(
    command, namespace, small_export, capsys
):
    command("import-tables", "--folder", small_export)
    command("stage-transactions", "--table", "staging=ledger", "--zone", "Europe/Kyiv")
    report = json.loads(capsys.readouterr().out.splitlines()[-1])
    assert (
        report["rows_written"]
        == {"ledger": namespace.read("ledger").count()}
        != {"ledger": 0}
    )


def test_stream_reads_landing_directory(spark, command, namespace, tmp_path):
    make_df(spark, STAGING_SCHEMA, [make_staged_row("t1")]).write.parquet(
        str(tmp_path / "inbox")
    )
    command("start-review-feed", "--staged", str(tmp_path / "inbox"), "--drain")
    assert values(namespace.read("review_notices"), "trn_id") == ["t1"]


def test_open_notices_reflect_replies_and_patches_in_namespace(command, namespace):
    populate_tables(
        namespace,
        stg_transactions=[
            make_staged_row("decided"),
            make_staged_row("sent back", handle_marker=False),
        ],
    )
    populate_tables(namespace, review_replies=[reply(1, "decided", "category:Pets")])
    populate_tables(
        namespace, trn_patches=[make_patch(1, "sent back", handle_marker="yes")]
    )
    command("start-open-notices", "--drain")
    assert values(namespace.read("open_notices"), "trn_id") == ["sent back"]


def test_published_analysis_reflects_applied_edits(command, namespace):
    staged_rows = [make_staged_row("t1", 1), make_staged_row("t2", 2)]
    populate_tables(
        namespace,
        stg_transactions=staged_rows,
        trn_patches=[make_patch(1, "t1", handle_marker="no")],
    )
    command("apply-patches")
    command("publish-analysis", "review_queue")
    assert values(namespace.read("review_queue"), "trn_id", "position") == [("t2", 1)]


@pytest.mark.parametrize("name", ANALYSES)
def test_analysis_inputs_match_required_parameters(name):
    compute, inputs = ANALYSES[name]
    parameters = inspect.signature(compute).parameters.values()
    aliases = {
        EDITED_STAGING: "staged",
        "staging": "staged",
        "dictionary_en": "dictionary",
        "dimension_files": "files",
    }
    assert [aliases.get(role, role) for role in inputs] == [
        p.name for p in parameters if p.default is p.empty
    ]
    assert all(role == EDITED_STAGING or hasattr(Tables, role) for role in inputs)
