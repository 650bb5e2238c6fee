"""Streaming jobs under restarts, redelivered batches and out-of-order messages."""

import json
from datetime import date

import pytest
from pyspark.errors import StreamingQueryException

from cardflow.models import scorecard
from cardflow.plain_sql import build_statement
from cardflow.quality.feed import find_label_corrections
from cardflow.schema import FIELD_NAMES, TRANSACTION_KEYS
from cardflow.sources.csv_files import HEADER
from cardflow.sources.messages import decode
from cardflow.sources.tables import history, messages
from cardflow.sources.topics import JsonLinesFolder, MessageArchive
from cardflow.streaming import alerts, retries, screening, sessions
from cardflow.streaming.follow import tail_files
from cardflow.streaming.job import start_query, await_queries
from cardflow.streaming.queries import history_to_messages, stream_fraud_scoring
from cardflow.streaming.replay import run_replay
from tests import awkward_data
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    append_to_archive,
    message,
    make_payment,
    compute_roc_auc,
    rows,
    create_transactions_df,
)


def delete_checkpoint_commit(checkpoint_dir, batch_id):
    """Delete a batch's commit log entry to simulate a crash just before the commit."""
    for name in (str(batch_id), f".{batch_id}.crc"):
        (checkpoint_dir / "commits" / name).unlink()


def run_with_crash_recovery(job_factory, folder):
    """Process the out-of-order edge-case messages in three batches, crashing after the second."""
    feed = awkward_data.generate_tables()["topic_messages"]
    source = MessageArchive(str(folder / "topic"), max_files=1)
    append_to_archive(folder / "topic", feed[::2])
    append_to_archive(
        folder / "topic", [row for i, row in enumerate(feed[1::2]) if i % 20]
    )
    job_factory(str(folder / "job")).catch_up(source)
    delete_checkpoint_commit(folder / "job" / "progress", 1)
    append_to_archive(folder / "topic", feed[1::40])
    return job_factory(str(folder / "job")).catch_up(source)


def test_history_check_recovers_from_crash(spark, awkward_dir, tmp_path):
    profiles_path = str(tmp_path / "habits")
    screening.store_user_profiles(history(spark, awkward_dir), profiles_path)
    result_df = run_with_crash_recovery(
        lambda job_dir: screening.HistoryCheck(spark, job_dir, profiles_path), tmp_path
    )
    assert_matches_sql(
        result_df,
        build_statement("cardflow.streaming", "stream_history_check"),
        awkward_dir,
    )


def test_small_batch_prunes_unrelated_profile_buckets(spark, tmp_path):
    history_df = create_transactions_df(
        spark, [make_payment(user=str(user)) for user in range(100)]
    )
    screening.store_user_profiles(
        history_df, str(tmp_path / "habits"), visits_per_bucket=20
    )
    user_bucket = (
        spark.read.parquet(str(tmp_path / "habits/users"))
        .filter("user = '1'")
        .first()
        .bucket
    )
    other_bucket_files = [
        p
        for p in tmp_path.glob("habits/*/*/*.parquet")
        if p.parent.name != f"bucket={user_bucket}"
    ]
    assert len(other_bucket_files) == 10
    for path in other_bucket_files:
        # Deliberately corrupt the file so that any attempt to read it fails.
        path.write_bytes(bytes(path.stat().st_size))
    job = screening.HistoryCheck(spark, str(tmp_path / "job"), str(tmp_path / "habits"))
    checks_df = run_one_batch_per_payment(
        job, tmp_path, [("2003-03-04 12:00", {"amount": 11.0})]
    )
    assert rows(checks_df) == [(0, "1", 1, 10.0, True, False)]


def test_streaming_scores_match_batch_scores(spark, awkward_dir, tmp_path):
    model = scorecard.train(history(spark, awkward_dir))
    model_path = str(tmp_path / "model")
    model.save(model_path)
    result_df = run_with_crash_recovery(
        lambda job_dir: screening.FraudScoring(spark, job_dir, model_path), tmp_path
    )
    unlabelled_df = (
        decode(messages(spark, awkward_dir)).filter("readable").drop("is_fraud")
    )
    assert rows(result_df.drop("is_fraud")) == rows(
        model.score(unlabelled_df)[["msg_offset", "score"]]
    )


def run_one_batch_per_payment(job, folder, events):
    for offset, (ts, overrides) in enumerate(events):
        append_to_archive(
            folder / "topic", [message(offset, make_payment(ts, **overrides), ts)]
        )
    return job.catch_up(MessageArchive(str(folder / "topic"), max_files=1))


def test_late_message_merges_sessions_at_gap_boundary(spark, tmp_path):
    job = sessions.CardSessions(spark, str(tmp_path / "job"))
    events = [(f"2003-03-03 {time}", {}) for time in ("10:00", "11:00", "10:30")]
    result_df = run_one_batch_per_payment(
        job, tmp_path, [*events, ("2003-03-03 12:00", {"user": None})]
    )
    assert rows(result_df.select("message_count", "sum_usd")) == [(3, 30.0)]


def test_retry_at_window_boundary_matches_failure_from_earlier_batch(spark, tmp_path):
    job = retries.RetryMatches(spark, str(tmp_path / "job"))
    events = [("2003-03-03 23:55", {"errors": "PIN"}), ("2003-03-04 00:05", {})]
    assert rows(run_one_batch_per_payment(job, tmp_path, events)) == [
        (0, "1", 10.0, 1, 600)
    ]


def test_fraud_report_expires_after_exactly_one_week(spark, tmp_path):
    job = alerts.UseAfterFraud(spark, str(tmp_path / "job"))
    events = [
        (ts, {})
        for ts in ("2003-03-03 12:00", "2003-03-10 12:00", "2003-03-10 12:00:01")
    ]
    result_df = run_one_batch_per_payment(
        job, tmp_path, [("2003-03-03 12:00", {"is_fraud": "Yes"}), *events]
    )
    assert rows(result_df.select("msg_offset", "fraud_offset")) == [(2, 0)]


def test_query_failure_stops_other_queries(spark, tmp_path):
    append_to_archive(tmp_path / "topic", [message(0, make_payment())])
    stream_df = MessageArchive(str(tmp_path / "topic")).stream(spark)
    healthy_query, failing_query = (
        start_query(df.writeStream.format("noop"), str(tmp_path / name), "1 second")
        for name, df in {
            "a": stream_df,
            "b": stream_df.filter("assert_true(false) IS NULL"),
        }.items()
    )
    with pytest.raises(StreamingQueryException):
        await_queries([healthy_query, failing_query])
    assert not healthy_query.isActive


def test_replay_publishes_each_valid_line_exactly_once(spark, tmp_path):
    def write_csv(name, *users):
        lines = [
            f'{user},0,2004,3,1,0:07,"$1,000.50",Chip,Shop,Town,,,5000,,No'
            for user in users
        ]
        (tmp_path / "csv" / name).write_text(
            "\n".join([HEADER, *lines, "", "too,short"])
        )

    def replay_and_read():
        run_replay(spark, str(tmp_path / "csv"), topic, str(tmp_path / "progress"))
        return rows(decode(topic.read(spark)).select("user", "amount"))

    topic = JsonLinesFolder(str(tmp_path / "messages"))
    (tmp_path / "csv").mkdir()
    write_csv("first.csv", "1", "1")
    assert replay_and_read() == [("1", 1000.5)] * 2
    delete_checkpoint_commit(tmp_path / "progress", 0)
    write_csv("second.csv", "2")
    assert (
        replay_and_read()
        == replay_and_read()
        == [("1", 1000.5), ("1", 1000.5), ("2", 1000.5)]
    )


def make_csv_line(user):
    return f"{user},0,2004,3,1,0:07,$5,Chip,Shop,Town,AA,1.0,5000,,No"


def test_replay_warns_on_header_mismatch_and_modified_file(spark, tmp_path, caplog):
    folder = tmp_path / "raw files"
    topic = JsonLinesFolder(str(tmp_path / "messages"))
    folder.mkdir()
    (folder / "usual.csv").write_text(f"{HEADER}\n{make_csv_line(1)}\n")
    (folder / "turned.csv").write_text(",".join(reversed(HEADER.split(","))))
    run_replay(spark, str(folder), topic, str(tmp_path / "progress"))
    assert caplog.messages == [
        "turned.csv has another header; its fields were read by position"
    ]
    with (folder / "usual.csv").open("a") as file:
        file.write(make_csv_line(2))
    run_replay(spark, str(folder), topic, str(tmp_path / "progress"))
    (warning,) = caplog.messages[1:]
    assert warning.startswith("1 files changed") and warning.endswith("usual.csv")


def test_tailing_publishes_complete_lines_once_and_maps_columns_by_header(
    spark, tmp_path, caplog
):
    def append_and_tail(text, **options):
        with (folder / "a b.csv").open("a", encoding="utf-8", newline="") as file:
            file.write(text)
        checkpoint_dir = str(tmp_path / "progress")
        rejected_df = tail_files(
            spark, str(folder), topic, checkpoint_dir, True, chunk_bytes=37, **options
        )
        assert [row.missing for row in rejected_df.collect()] == [["Zip"]]
        return [
            user
            for (user,) in rows(
                decode(topic.read(spark)).filter("zip = '1.0'")[["user"]]
            )
        ]

    folder = tmp_path / "csv"
    topic = JsonLinesFolder(str(tmp_path / "messages"))
    folder.mkdir()
    reordered_lines = (
        ",".join(['"x,y"', *reversed(line.split(","))])
        for line in (HEADER, make_csv_line(0))
    )
    (folder / "turned.csv").write_text(
        "\n".join([*reordered_lines, make_csv_line(9), ""])
    )
    (folder / "short.csv").write_text(
        f"{HEADER.replace('Zip', 'zip')}\n{make_csv_line(9)}\n"
    )
    initial_text = f"\ufeff{HEADER}\r\n{make_csv_line(1)}\r\n{make_csv_line(1)}\n{make_csv_line('é')[:-1]}"
    assert append_and_tail(initial_text) == ["0", "1", "1"]
    delete_checkpoint_commit(tmp_path / "progress" / "delivery", 0)
    assert append_and_tail(f"o\n{make_csv_line(2)}") == ["0", "1", "1", "é"]
    assert append_and_tail("", finished=True) == ["0", "1", "1", "2", "é"]
    assert "short.csv lacks ['Zip']" in caplog.text


def test_republished_history_round_trips(spark, awkward_dir):
    result = rows(history_to_messages(spark, awkward_dir))
    assert_rows_equal(
        [row[1:] for row in result],
        rows(history(spark, awkward_dir).select(FIELD_NAMES)),
    )
    assert all(
        json.loads(payload) == dict(zip(FIELD_NAMES, fields))
        for payload, *fields in result
    )


@pytest.mark.parametrize("job", [alerts.UseAfterFraud, retries.RetryMatches])
def test_offset_keyed_jobs_reject_source_without_offsets(spark, job, tmp_path):
    with pytest.raises(ValueError, match="offsets"):
        job(spark, str(tmp_path / "job")).start(JsonLinesFolder(str(tmp_path)))


def test_streaming_scores_detect_fraud_with_unchanged_labels(spark, sample_dir):
    feed_df = messages(spark, sample_dir)
    unchanged_df = decode(feed_df).join(
        find_label_corrections(feed_df), TRANSACTION_KEYS, "left_anti"
    )
    scores_df = stream_fraud_scoring(spark, sample_dir).join(
        unchanged_df, "msg_offset", "left_semi"
    )
    assert compute_roc_auc(scores_df) >= 0.9


def test_model_generalizes_to_feed(spark, sample_dir):
    # A fifth of this feed's fraud records are relabelled duplicates of clean messages, so they score like the originals.
    assert compute_roc_auc(stream_fraud_scoring(spark, sample_dir)) >= 0.8
