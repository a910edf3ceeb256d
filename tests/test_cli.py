"""Tests for the CLI, run in the shared test SparkSession."""

import json

import pytest

from tallyhouse import cli
from tallyhouse.plans.ledger.entries import ACCOUNT_KEY
from tallyhouse.sources.datasets import SCHEMAS
from tests.support import STATEMENTS, assert_rows_equal, item, page, utc, write_files


@pytest.fixture
def run(spark):
    def run_command(*argv: object) -> None:
        args = cli.build_parser().parse_args(map(str, argv))
        args.run(spark, args)

    return run_command


@pytest.fixture
def target(database) -> list[str]:
    return ["--database", database.name, "--location", database.location]


def write_json_lines(path, *records: dict):
    path.parent.mkdir(exist_ok=True)
    path.write_text("\n".join(map(json.dumps, records)))
    return path


@pytest.fixture
def rules(tmp_path) -> list:
    rule = {"rule_id": 1, "priority": 1, "like_pattern": "%diner%"}
    records = (
        rule | {"rule_set": name, "category": name.upper()} for name in ("food", "fun")
    )
    return [
        "--rules",
        write_json_lines(tmp_path / "rules.jsonl", *records),
        "--rule-set",
    ]


def test_list_describes_every_query(capsys):
    cli.main(["list"])
    assert (
        "monthly_category_report       Total each owner's ledger"
        in capsys.readouterr().out
    )


def test_query_accepts_parameters_and_writes_parquet(spark, run, odd_data, tmp_path):
    command = (
        "query",
        "transaction_search",
        "--data",
        odd_data,
        "--parquet",
        tmp_path / "out",
    )
    with pytest.raises(SystemExit, match="no parameter 'typo'"):
        run(*command, "--set", "typo", "1")
    run(*command, "--set", "any_of", '["%gear"]')
    result_df = (
        spark.read.parquet(str(tmp_path / "out")).select("description").distinct()
    )
    assert_rows_equal(result_df, [("COLD GEAR",)])


def test_ledger_workflow_end_to_end(spark, run, target, rules, tmp_path, capsys):
    export_dir = tmp_path / "export"
    review = {"review_id": 1, "owner_id": 0, "reviewed_at": "2023-01-01T00:00:00Z"}
    reviews_path = write_json_lines(
        tmp_path / "r.json", review | {"description": "SALARY", "category": "PAY"}
    )
    run("reset", *target)
    run(
        "load-statements",
        write_files(tmp_path / "in", STATEMENTS),
        *rules,
        "food",
        *target
    )
    run("relabel", *rules, "fun", "--revision", "2", *target)
    run("merge-reviews", reviews_path, *target)
    run("publish", "--export", export_dir, *target)
    published = spark.read.csv(str(export_dir), header=True, escape='"').select(
        "category"
    )
    assert_rows_equal(published, [("FUN",), ("PAY",)] + [("UNCLASSIFIED",)] * 3)
    for command, expected_output in (
        (["monthly-report", *rules, "food"], "FOOD"),
        (["sql", "SELECT max(amount) FROM {ledger}"], "2500.00"),
        (["status"], "713.00"),
    ):
        capsys.readouterr()
        run(*command, *target)
        assert expected_output in capsys.readouterr().out


def test_streaming_table_requires_checkpoint(spark, run, database, target, tmp_path):
    command = ["live-listening", "hours", tmp_path / "polls", *target]
    page(spark, 1, item("2022-07-01T16:00:56Z")).write.parquet(str(tmp_path / "polls"))
    with pytest.raises(SystemExit, match="needs --checkpoint"):
        run(*command)
    run(*command, "--checkpoint", tmp_path / "progress")
    assert_rows_equal(
        database.read("hourly_plays").select("hour_start"), [(utc(2022, 7, 1, 16),)]
    )


def test_categorize_exports_levels_and_rejects_unknown_rule_set(
    spark, run, rules, tmp_path
):
    level = {
        "mapping_id": 1,
        "category": "FOOD",
        "general_categories": "G",
        "needs_vs_wants": "N",
    }
    command = [
        "categorize",
        write_files(tmp_path / "in", STATEMENTS),
        "--export",
        tmp_path / "out",
    ]
    command += ["--levels", write_json_lines(tmp_path / "levels.json", level), *rules]
    with pytest.raises(SystemExit, match="no rule set 'typo'"):
        run(*command, "typo")
    run(*command, "food")
    exported = spark.read.csv(str(tmp_path / "out"), header=True, escape='"')
    assert exported.filter("needs_vs_wants = 'N'").count() == 1


def test_load_plays_uses_given_time_zone(run, database, target, tmp_path):
    response = json.dumps({"items": [item("1970-01-01T00:00:05Z")]})
    envelope = {"page_id": 1, "listener_id": 1, "fetched_at": "2023-01-01T00:00:00Z"}
    input_dir = write_json_lines(
        tmp_path / "in/1.json", envelope | {"json_text": response}
    ).parent
    run(
        "load-plays",
        input_dir,
        "--zone",
        "Asia/Tokyo",
        "--checkpoint",
        tmp_path / "progress",
        *target
    )
    run("load-plays", input_dir, "--zone", "Asia/Tokyo", *target)
    assert_rows_equal(
        database.read("plays").select("unique_identifier"), [("s1-32405",)]
    )


def test_rosters_are_imported(run, database, target, tmp_path):
    run("import-rosters", write_files(tmp_path, {"list.csv": "zip\n07001\n"}), *target)
    assert_rows_equal(database.read("contacts").select("zip"), [("07001",)])


def test_load_sql_and_withdraw_support_custom_tables_and_key(
    spark, run, database, target, tmp_path
):
    staging_dir = str(tmp_path / "staged")
    staged_rows = [
        (1, account, utc(2023, 1, account), "1/5/2022", "Diner", None, "-2")
        for account in (1, 2)
    ]
    spark.createDataFrame(staged_rows, SCHEMAS["staged_transactions"]).write.parquet(
        staging_dir
    )
    table_args = [
        *target,
        "--raw-table",
        "lines",
        "--labelled-table",
        "loud",
        "--key",
        *ACCOUNT_KEY,
    ]
    sql = "SELECT *, upper(description) AS category FROM {raw}"
    run("load-sql", sql, "--staged", staging_dir, "--buckets", 2, *table_args)
    assert_rows_equal(
        database.read("loud").select("account_id", "category"),
        [(1, "DINER"), (2, "DINER")],
    )
    run(
        "withdraw",
        staging_dir,
        "--start",
        "2023-01-01",
        "--end",
        "2023-01-02",
        *table_args
    )
    assert_rows_equal(database.read("lines").select("account_id"), [(2,)])


def test_raw_responses_are_loaded_into_custom_tables(run, database, target, tmp_path):
    response = {"items": [item("1970-01-01T00:00:05Z")]}
    write_json_lines(tmp_path / "listener_id=1" / "20230101T000000Z_1.json", response)
    run(
        "load-answers",
        tmp_path,
        "--zone",
        "UTC",
        "--tables",
        "heard",
        "discs",
        "bands",
        *target
    )
    assert_rows_equal(database.read("heard").select("unique_identifier"), [("s1-5",)])
