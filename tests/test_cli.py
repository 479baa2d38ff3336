"""The command line, run in-process against the test session."""

import json
import os
import uuid

from stratus import cli
from stratus.sources.inputs import table_path


def test_load_command(spark, odd, capsys):
    ns = f"t_{uuid.uuid4().hex[:10]}"
    code = cli.main(["load", "--input", table_path(odd, "payloads"), "--table", f"{ns}.obs", "--rejects", f"{ns}.rej"])
    assert code == 0
    out = json.loads(capsys.readouterr().out.strip().splitlines()[-1])
    assert out["start_after"] == 0
    assert out["outcomes"]["accepted"] == spark.table(f"{ns}.obs").count()


def test_load_command_from_json_lines(spark, scratch_dir, capsys):
    # made-up landed file: one good document and one truncated line
    from tests.test_edge_cases import doc

    os.makedirs(os.path.join(scratch_dir, "landing"), exist_ok=True)
    with open(os.path.join(scratch_dir, "landing", "a.jsonl"), "w", encoding="utf-8") as fh:
        fh.write(doc() + "\n" + doc()[:20] + "\n")
    ns = f"t_{uuid.uuid4().hex[:10]}"
    code = cli.main(["load", "--input", scratch_dir, "--format", "jsonl", "--table", f"{ns}.obs", "--rejects", f"{ns}.rej"])
    assert code == 0
    assert spark.table(f"{ns}.obs").count() == 1
    assert [(r.line_no, r.reason) for r in spark.table(f"{ns}.rej").collect()] == [(2, "malformed_json")]


def test_check_command_fails_on_violations(spark, odd, capsys):
    ns = f"t_{uuid.uuid4().hex[:10]}"
    spark.sql(f"CREATE NAMESPACE {ns}")
    spark.read.parquet(table_path(odd, "db_rows")).write.saveAsTable(f"{ns}.db_rows")
    specs = spark.createDataFrame([(1, "db_rows", "id", "unique", True)],
                                  "check_id bigint, table_name string, column_name string, check_name string, enabled boolean")
    path = os.path.join(spark.conf.get("spark.sql.warehouse.dir").replace("file:", ""), f"specs_{ns}")
    specs.write.parquet(path)
    assert cli.main(["check", "--specs", path, "--table", f"db_rows={ns}.db_rows"]) == 1
    assert json.loads(capsys.readouterr().out.strip().splitlines()[-1])["passed"] is False


def test_stream_command_until_caught_up(spark, odd, scratch_dir):
    from stratus.plans import reports
    from stratus.streaming import ingest

    landing = os.path.join(scratch_dir, "landing")
    spark.read.parquet(table_path(odd, "payloads")).repartition(3).write.parquet(landing)
    ns = f"t_{uuid.uuid4().hex[:10]}"
    code = cli.main(["stream", "--source", landing, "--table", f"{ns}.obs", "--rejects", f"{ns}.rej",
                     "--outcomes", f"{ns}.out", "--checkpoint", os.path.join(scratch_dir, "cp"), "--until-caught-up"])
    assert code == 0
    assert ingest.streamed_rows(spark, f"{ns}.obs").count() == reports.flatten_payloads(spark, odd).count()


def test_report_command(spark, odd, scratch_dir, capsys):
    from stratus.plans import reports

    assert cli.main(["report", "load_summary", "--data", odd]) == 0
    printed = [json.loads(line) for line in capsys.readouterr().out.strip().splitlines()]
    assert {r["outcome"]: r["rows"] for r in printed} == {
        r.outcome: r.rows for r in reports.load_summary(spark, odd).collect()}
    out = os.path.join(scratch_dir, "summary")
    assert cli.main(["report", "check_suite", "--data", odd, "--out", out]) == 0
    assert spark.read.parquet(out).count() == reports.check_suite(spark, odd).count()
