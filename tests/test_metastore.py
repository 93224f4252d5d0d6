"""Test jobs that run sequentially in separate processes and share an embedded Hive metastore.

The other tests use Spark's in-memory catalog, which is more permissive than the metastore.
"""

import json
import os
import subprocess
import sys
from pathlib import Path

import ledgerline
from ledgerline.queries.shared_sql import STAGING_COLUMNS
from ledgerline.queries.staging_sql import CATCH_UP_LEDGER
from tests.support import AS_OF, to_multiset, run_sql

RUN_COMMANDS_SCRIPT = """
import sys
from ledgerline.cli import main
for command in sys.argv[1:]:
    main([*command.split(), "--namespace", "bank"])
"""


def run_commands(work_dir, *commands):
    """Run CLI commands in a subprocess and return their parsed JSON reports."""
    spark_conf = [
        "spark.ui.enabled=false",
        "spark.sql.shuffle.partitions=4",
        "spark.driver.extraJavaOptions=-Dderby.system.durability=test",
        f"spark.checkpoint.dir={work_dir}",
    ]
    env = os.environ | {
        "PYTHONPATH": str(Path(ledgerline.__file__).parents[1]),
        "PYSPARK_SUBMIT_ARGS": " ".join(
            [*(f"--conf {setting}" for setting in spark_conf), "pyspark-shell"]
        ),
    }
    args = [sys.executable, "-c", RUN_COMMANDS_SCRIPT, *commands]
    result = subprocess.run(
        args, cwd=work_dir, env=env, capture_output=True, text=True, timeout=600
    )
    assert result.returncode == 0, result.stderr[-3000:]
    return [json.loads(line) for line in result.stdout.splitlines()[-len(commands) :]]


def test_new_process_resumes_from_persisted_state(small_export, tmp_path):
    ingest_cmd = f"ingest-transactions --as-of {AS_OF}"
    catch_up_cmd = f"catch-up --as-of {AS_OF}"
    merge_cmd = "merge-loads --name raw_transactions --keep-newest 0"
    import_cmd = f"import-tables --folder {small_export}"
    run_commands(
        tmp_path,
        import_cmd,
        ingest_cmd,
        merge_cmd,
        "rebuild-raw-index",
        "publish-staging-view",
        "sketch-activity",
    )
    catch_up_report, staging_report, *_ = run_commands(
        tmp_path, catch_up_cmd, "stage-transactions", "sketch-activity", "fold-edits"
    )
    assert "raw_transactions" not in catch_up_report["rows_written"]
    assert staging_report["rows_written"] == {"stg_transactions": 0}

    latest_staging_dir = max(
        tmp_path.glob("spark-warehouse/bank.db/stg_transactions/*"),
        key=os.path.getmtime,
    )
    _, actual = run_sql(
        small_export, f"SELECT {STAGING_COLUMNS} FROM '{latest_staging_dir}/*.parquet'"
    )
    assert to_multiset(actual) == to_multiset(run_sql(small_export, CATCH_UP_LEDGER)[1])
