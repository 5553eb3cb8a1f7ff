"""End-to-end tests that check the files written by the batch jobs and the CLI."""

import csv
import json
from datetime import datetime

import pytest

from tests.support.awkward_rows import near_duplicate_chain, random_text
from textkin import as_documents, cli
from textkin.jobs import evaluation, folder_runs, ingestion
from textkin.sources.outbox import Outbox
from textkin.sources.store import DocumentStore
from textkin.sources.tables import SCHEMAS

HEADER = ["doc1", "doc2", "similarity"]


def parts(folder):
    return [
        part.read_text("utf-8").splitlines() for part in sorted(folder.glob("part-*"))
    ]


def read_csv_rows(folder):
    tables = [list(csv.reader(lines)) for lines in parts(folder)]
    assert tables and all(table[0] == HEADER for table in tables)
    return [row for table in tables for row in table[1:]]


def published(topic):
    files = (
        lines for delivery in sorted(topic.glob("0*")) for lines in parts(delivery)
    )
    return [json.loads(line) for lines in files for line in lines]


def list_child_names(folder):
    return {child.name for child in folder.iterdir()}


@pytest.fixture
def command(spark):
    return lambda *args: cli.main([str(arg) for arg in args])


@pytest.fixture
def inbox(tmp_path):
    folder = tmp_path / "inbox"
    folder.mkdir()
    chain = near_duplicate_chain(1, 2, step=1)
    texts = {
        "a.txt": random_text(2),
        'b, "é".txt': chain[0],
        "c.txt": chain[0],
        "d.txt": chain[1],
    }
    for name, text in texts.items():
        (folder / name).write_text(text)
    return folder


@pytest.fixture
def requests(spark, tmp_path):
    bodies = [
        {"text": " first ", "filename": "doc1"},
        {"documents": [{"text": "second", "filename": "doc1.txt"}, {"text": "   "}]},
        {"documents": []},
    ]
    rows = [
        (i, datetime(2026, 1, 1), json.dumps(body)) for i, body in enumerate(bodies)
    ]
    path = tmp_path / "requests"
    spark.createDataFrame(rows, SCHEMAS["upload_requests"]).write.parquet(str(path))
    return path


def test_run_overwrites_previous_results(command, inbox, tmp_path, capsys):
    output = tmp_path / "out"
    output.mkdir()
    (output / "notes.md").write_text("not the job's to touch")
    assert command("run", inbox, output) == 0
    assert "Matches above threshold (0.5): 3" in capsys.readouterr().out
    assert ['b, "é".txt', "c.txt", "1.0"] in read_csv_rows(output / "pairs.csv")
    [report] = parts(output / "report.txt")
    assert report[4:] == [
        "",
        'b, "é".txt <-> c.txt : 1.0000',
        'b, "é".txt <-> d.txt : 0.9500',
        "c.txt <-> d.txt : 0.9500",
    ]

    command("run", inbox, output, "--limit", 2, "--threshold", 0.75)
    assert read_csv_rows(output / "pairs.csv") == []
    assert parts(output / "report.txt") == [
        [
            "Total documents: 2",
            "Total buckets: 20",
            "Candidate pairs: 0",
            "Matches above threshold (0.75): 0",
            "",
        ]
    ]
    assert list_child_names(output) == {"notes.md", "pairs.csv", "report.txt"}


def test_command_fails_fast_on_invalid_parameters(command, inbox, tmp_path, capsys):
    with pytest.raises(SystemExit):
        command("run", inbox, tmp_path / "out", "--bands", 11)
    assert "do not fit in 50 hashes" in capsys.readouterr().err
    assert not (tmp_path / "out").exists()


def test_failed_evaluation_preserves_results(
    spark, inbox, tmp_path, monkeypatch, caplog
):
    monkeypatch.setattr(evaluation, "evaluate", lambda *_: 1 / 0)
    pairs = folder_runs.find_near_duplicates(
        spark, str(inbox), str(tmp_path), evaluate=True
    )
    assert pairs.count() == 3
    assert "the evaluation failed" in caplog.text


def test_evaluation_writes_tables_only_for_two_or_more_documents(
    spark, command, inbox, tmp_path
):
    documents = as_documents(
        spark.sql("SELECT id, 'some text' AS text FROM range(5)"), "id"
    )
    assert evaluation.evaluate(documents, str(tmp_path / "out"), limit=1).count() == 0
    assert not (tmp_path / "out").exists()

    command("evaluate", inbox, tmp_path / "out", "--limit", 3)
    assert spark.read.parquet(str(tmp_path / "out/summary")).first()[:3] == (3, 3, 1)
    for table, total in {"score": 3, "bucket_size": 20, "token_count": 3}.items():
        bins = spark.read.parquet(str(tmp_path / f"out/{table}_histogram")).collect()
        assert (len(bins), sum(row.frequency for row in bins)) == (15, total)


def test_line_pairs_and_exports_are_written_in_order(command, inbox, tmp_path):
    command("lines", inbox, tmp_path, "--seed", 7)
    line_pairs = read_csv_rows(tmp_path / "line_pairs.csv")
    assert [row[:2] for row in line_pairs] == [
        ['b, "é"', "c"],
        ['b, "é"', "d"],
        ["c", "d"],
    ]
    command(
        "export",
        tmp_path / "line_pairs.csv",
        tmp_path,
        "--keyword",
        " É ",
        "--ascending",
    )
    assert read_csv_rows(tmp_path / "export.csv") == [line_pairs[1], line_pairs[0]]
    command("lines", inbox, tmp_path, "--limit", 3)
    assert read_csv_rows(tmp_path / "line_pairs.csv") == line_pairs[:1]


def test_dashboard_treats_missing_inputs_as_empty(spark, command, tmp_path):
    command(
        "dashboard", tmp_path / "no corpus", tmp_path / "no pairs", tmp_path / "out"
    )
    assert list_child_names(tmp_path / "out") == set(
        "headline score_histogram top_pairs graph_edges graph_degrees document_profiles".split()
    )
    headline = spark.read.parquet(str(tmp_path / "out/headline")).collect()
    assert sorted(headline) == [(scope, 0, 0, 0.0, 0.0, 0) for scope in ("all", "high")]


def test_uploads_are_stored_and_published_oldest_first(
    spark, command, requests, tmp_path
):
    store = tmp_path / "store"
    topic = tmp_path / "topic"
    assert command("upload", requests, store, tmp_path / "out", "--publish", topic) == 0
    messages = published(topic)
    assert [body["text"] for body in messages] == ["first", "second"]
    assert [body["doc_id"] for body in messages] == ["doc1", "doc1"]
    for status, reason in {
        "skipped": "empty_text",
        "rejected": "bad_documents",
    }.items():
        partition = spark.read.parquet(str(tmp_path / f"out/uploads/status={status}"))
        assert [row.reason for row in partition.collect()] == [reason]

    items = ingestion.ingest_uploads(
        spark.read.parquet(str(requests)), str(tmp_path / "out")
    )
    replayed = ingestion.store_uploads(
        items.filter("request_id = 0"), DocumentStore(spark, str(store))
    )
    assert replayed.collect() == [("doc1.txt", "second", 1, "unchanged")]


def test_failed_publish_keeps_stored_documents_and_can_be_resent(
    spark, command, requests, tmp_path, caplog
):
    (tmp_path / "file").write_text("no folder can be made below a file")
    store = tmp_path / "store"
    topic = tmp_path / "file/topic"
    assert command("upload", requests, store, tmp_path / "out", "--publish", topic) == 1
    assert "could not publish" in caplog.text
    assert DocumentStore(spark, str(store)).current().count() == 1

    def read_outcomes():
        rows = sorted(Outbox(spark, str(tmp_path / "out/outbox")).outcomes().collect())
        return [(row.outcome, bool(row.publish_error)) for row in rows]

    assert read_outcomes() == [("unsent", True), ("unsent", True), ("skipped", False)]
    for _ in range(2):
        assert command("resend", tmp_path / "out", tmp_path / "topic") == 0
    assert read_outcomes() == [
        ("superseded", True),
        ("resent", True),
        ("skipped", False),
    ]
    assert [body["text"] for body in published(tmp_path / "topic")] == ["second"]


def test_shared_store_runs_with_single_source(spark, command, requests, tmp_path):
    spark.read.parquet(str(requests)).write.parquet(
        str(tmp_path / "in/upload_requests")
    )
    command("stream", "shared-store", tmp_path / "in", tmp_path / "out")
    stored = DocumentStore(spark, str(tmp_path / "out/store")).current()
    assert stored.select("filename", "text").collect() == [("doc1.txt", "second")]


def test_table_pairs_can_be_exported(spark, command, tmp_path):
    spark.range(2).selectExpr("id AS doc_id", "'twins' AS text").write.parquet(
        f"{tmp_path}/in"
    )
    command("table", tmp_path / "in", tmp_path)
    command("export", tmp_path / "pairs", tmp_path)
    assert read_csv_rows(tmp_path / "export.csv") == [["0", "1", "1.0"]]


def test_reimport_computes_signatures_only_for_changed_files(
    spark, command, inbox, tmp_path, capsys
):
    args = ("import", inbox, tmp_path / "store", "--index", tmp_path / "index")
    command(*args)
    assert "added |3" in capsys.readouterr().out
    (inbox / "d.txt").write_text(random_text(3))
    command(*args)
    assert "removed|2" in capsys.readouterr().out
    command(*args)
    assert "removed" not in capsys.readouterr().out
    command("match", tmp_path / "store", tmp_path / "index", tmp_path / "out")
    assert read_csv_rows(tmp_path / "out/pairs.csv") == [['b, "é".txt', "c.txt", "1.0"]]
    signature_batches = sorted((tmp_path / "index/signatures").glob("0*"))
    assert [spark.read.parquet(str(batch)).count() for batch in signature_batches] == [
        4,
        1,
        0,
    ]
