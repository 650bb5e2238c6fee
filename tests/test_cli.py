"""End-to-end tests that chain CLI commands into typical workflows."""

import json

import pytest

from cardflow import cli
from cardflow.cli.options import topic
from cardflow.sources.csv_files import HEADER
from cardflow.sources.topics import JsonLinesFolder, KafkaTopic, MessageArchive
from cardflow.streaming.live_reports import HourReport
from cardflow.streaming.screening import FraudScoring, HistoryCheck
from tests import awkward_data
from tests.support import message, rows

CSV_LINES = [
    '1,0,2003,3,1,06:21,"$1,000.00",Chip,"Shop, Inc.",Town,AA,1000.0,5000,,No',
    '1,0,2003,3,2,06:40,$5.00,Chip,"Shop, Inc.",Town,AA,1000.0,5000,,Yes',
    '2,0,2003,3,9,07:00,$5.00,Chip,"Shop, Inc.",Town,AA,1000.0,5000,,No',
]


@pytest.fixture
def run(spark, tmp_path):
    """Return a CLI runner that expands '@' to a temp directory containing `csv/cards.csv`."""
    (tmp_path / "csv").mkdir()
    (tmp_path / "csv" / "cards.csv").write_text("\n".join([HEADER, *CSV_LINES]))

    def run_command(command):
        args = cli.build_parser().parse_args(
            [arg.replace("@", str(tmp_path)) for arg in command.split()]
        )
        args.run(spark, args)

    return run_command


def test_pipeline_runs_stage_by_stage(spark, run, tmp_path):
    response = {"lookup_id": 1, "body": json.dumps({"rates": {"VND": 25000}})}
    lookups = {
        "rate_replies": [response | {"looked_up_at": message(0, None)["arrived_at"]}]
    }
    awkward_data.write_tables(tmp_path, lookups)
    run("replay --csv @/csv --to json:@/topic --progress @/sent")
    run("ingest --topic json:@/topic --store @/store --start earliest --rate-lookups @")
    run("compact --store @/store")
    run(
        "daily --store @/store --date 2003-03-08 --reports @/out --database staged --export @/bi"
    )
    run("export --store @/store --output @/export")
    run("live hour-report --topic json:@/topic --output @/live --batch-size 1")

    assert rows(spark.table("staged.v_merchant")) == [
        ("Shop, Inc.", 1, 25_000_000.0, 50.0, 1)
    ]
    (hourly_csv,) = (tmp_path / "bi" / "df_hour_summary").glob("*.csv")
    assert hourly_csv.read_text().splitlines()[1:] == ["6,1,50.0,1"]
    assert spark.read.csv(str(tmp_path / "export"), header=True).count() == 2
    assert (
        spark.read.parquet(*map(str, tmp_path.glob("store/segments/*/data"))).count()
        == 2
    )
    live_report_df = HourReport(spark, str(tmp_path / "live")).result()
    assert rows(live_report_df) == [(6, 1, 50.0, 1), (7, 1, 0.0, 0)]


def test_full_pipeline_is_idempotent(spark, run, tmp_path):
    for _ in range(2):
        run(
            "all --csv @/csv --output @/system --date 2003-03-09 --reports @/out --database whole"
        )
        assert rows(
            spark.table("whole.v_state").select("transaction_count", "sum_amount")
        ) == [(2, 1005 * 26000.0)]
        assert (
            spark.read.csv(str(tmp_path / "system" / "export"), header=True).count()
            == 2
        )


def test_validation_reporting_and_scoring_commands(spark, run, tmp_path):
    run("validate --csv @/csv --output @/checked")
    run("replay --csv @/csv --to json:@/topic --progress @/sent")
    run("ingest --topic json:@/topic --store @/store --start earliest")
    run(
        "backfill --store @/store --report city --since 2003-03-08 --date 2003-03-09 --output @/by"
    )
    run(
        "advance --store @/store --progress @/sums --date 2003-03-02 --reports @/r --database sums"
    )
    run("republish --store @/store --to json:@/again")
    run("train --store @/store --model @/model")
    run("screen --topic json:@/again --model @/model --output @")

    files_df = spark.read.parquet(f"{tmp_path}/checked/files")
    assert rows(files_df.select("file_name", "line_count", "accepted_count")) == [
        ("cards.csv", 4, 3)
    ]
    assert rows(spark.table("sums.v_hour")) == [(6, 1, 50.0, 1)]
    cities_df = spark.read.parquet(f"{tmp_path}/by").select(
        "merchant_city", "transaction_count"
    )
    assert rows(cities_df) == [("Town", 1), ("Town", 2)]
    scores_df = FraudScoring(spark, f"{tmp_path}/scoring", f"{tmp_path}/model").result()
    assert rows(scores_df.filter("score BETWEEN 0 AND 1")[["is_fraud"]]) == [
        ("No",),
        ("No",),
        ("Yes",),
    ]
    checks_df = HistoryCheck(
        spark, f"{tmp_path}/history-check", f"{tmp_path}/model/habits"
    ).result()
    assert rows(checks_df.select("user", "history_max")) == [
        ("1", 1000.0),
        ("1", 1000.0),
        ("2", 5.0),
    ]


def test_store_maintenance_commands(spark, run, tmp_path, capsys):
    with (tmp_path / "csv" / "cards.csv").open("a") as file:
        file.write(f"\n{CSV_LINES[2].replace('No', 'NO')}\n")
    awkward_data.write_tables(tmp_path, {})
    run("load --data @ --store @/store")
    run("follow --csv @/csv --to json:@/topic --progress @/sent --by-header")
    run("ingest --topic json:@/topic --store @/store --start earliest --quarantine")
    run("redrive --store @/store")
    run(
        "erase --store @/store --before 2003-03-05 --date 2003-03-09 --reports @/r --database kept"
    )
    run("restore --reports @/r --database reopened")
    run("obsolete @/store")
    assert rows(spark.table("reopened.v_hour")) == [(7, 2, 0.0, 0)]
    obsolete_dirs = [
        line.split("/store/")[1].split("/")[0]
        for line in capsys.readouterr().out.split()
    ]
    assert obsolete_dirs == ["data", "fraud", "quarantine"]


def test_runs_named_query(spark, run, awkward_dir, tmp_path):
    run(f"query weekday_hour_grid --data {awkward_dir} --output @/grid")
    assert spark.read.parquet(str(tmp_path / "grid")).count() == 168


def test_parses_topic_uris():
    servers = "one.example:9092,two.example:9092"
    assert topic(f"kafka://{servers}/cards") == KafkaTopic(servers, "cards")
    assert topic("json:hdfs:///feed") == JsonLinesFolder("hdfs:///feed")
    assert topic("archive:/feed") == MessageArchive("/feed")


@pytest.mark.parametrize(
    "line",
    [
        "daily --store s --reports r --date 31/12/2003",
        "ingest --store s --topic kafka://no-topic",
        "replay --csv c --progress p --to archive:read-only",
        "query no_such_query --data d --output o",
    ],
)
def test_rejects_invalid_arguments(line):
    with pytest.raises(SystemExit):
        cli.build_parser().parse_args(line.split())
