"""Check how many times the store jobs scan stored data. All texts are synthetic."""

import pytest
from pyspark.sql.functions import array, col, lit, udf, unix_micros

from tests.support import brute_force
from tests.support.awkward_rows import START, near_duplicate_chain, random_text
from textkin.jobs import dashboard, store_run
from textkin.settings import MatchSettings
from textkin.sources.pair_index import PairIndex
from textkin.streaming import shared_store

CHAIN = near_duplicate_chain(1, 4, step=1)
UNRELATED = [(f"other{i}", random_text(10 + i)) for i in range(20)]


@pytest.fixture
def session(spark):
    """Return a session with auto-broadcast joins disabled to simulate large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


def documents(session, rows):
    return session.createDataFrame(rows, "doc string, text string")


class ReadCounter:
    """Counts scans by tracking reads of the single row that matches a condition."""

    def __init__(self, session, condition):
        accumulator = self._seen = session.sparkContext.accumulator(0)
        count_udf = udf(
            lambda matched: accumulator.add(int(bool(matched))) or True, "boolean"
        )
        # Mark the UDF nondeterministic, or Spark may filter out the row before it is counted.
        self._note = count_udf.asNondeterministic()(condition)

    def of(self, df):
        return df.filter(self._note)

    def through(self, monkeypatch, target, reader_name):
        original_reader = getattr(target, reader_name)
        monkeypatch.setattr(
            target, reader_name, lambda *args: self.of(original_reader(*args))
        )
        return self

    @property
    def count(self):
        return self._seen.value


def test_large_batch_scans_stored_signatures_at_most_twice(
    session, tmp_path, monkeypatch
):
    index = PairIndex(session, str(tmp_path))
    first_batch = [("a", CHAIN[0]), ("b", CHAIN[1]), *UNRELATED]
    second_batch = [("b", ""), ("c", CHAIN[2])]
    index.update("first", documents(session, first_batch))
    with monkeypatch.context() as patcher:
        reads = ReadCounter(session, col("doc") == "other0").through(
            patcher, index.signatures, "read"
        )
        index.update("second", documents(session, second_batch))
    assert 1 <= reads.count <= 2
    actual = {pair[:2]: pair.similarity for pair in index.results().pairs.collect()}
    assert actual == brute_force.matches(dict(first_batch + second_batch)) != {}


def test_large_batch_preserves_pairs_for_null_and_duplicate_ids(session, tmp_path):
    index = PairIndex(session, str(tmp_path))
    first_batch = [
        (None, CHAIN[0]),
        ("twice", random_text(2)),
        ("twice", random_text(2)),
        ("blank", ""),
    ]
    index.update("first", documents(session, first_batch))
    index.update(
        "second",
        documents(session, [("a", CHAIN[1]), ("b", random_text(2)), ("c", " ")]),
    )
    index.update("none", documents(session, []))
    pairs, counts = index.results()
    assert sorted(pairs.collect()) == [
        ("a", "a", 0.95),
        ("b", "twice", 1.0),
        ("b", "twice", 1.0),
        ("blank", "c", 1.0),
    ]
    assert counts.select("documents", "matches").collect() == [(7, 5)]


def test_dashboard_scans_corpus_once_and_counts_all_readable_rows(session, tmp_path):
    rows = [
        ("a", "one"),
        ("twice", "two"),
        ("twice", "two"),
        (None, ""),
        ("unreadable", None),
    ]
    reads = ReadCounter(session, col("filename") == "a")
    corpus = reads.of(documents(session, rows).toDF("filename", "text"))
    pairs = session.createDataFrame([], "doc1 string, doc2 string, similarity double")
    headline = dashboard.refresh(pairs, corpus, str(tmp_path))
    assert [row.total_docs for row in headline.collect()] == [4, 4]
    assert reads.count == 1


def test_refresh_parses_result_file_at_most_twice(session, tmp_path, monkeypatch):
    reads = ReadCounter(session, col("doc1") == "a")
    reads.through(monkeypatch, store_run.pair_csv, "read_pairs")
    consumer = shared_store.StoreDashboard(session, str(tmp_path))
    writes = documents(session, [("a", CHAIN[0]), ("b", CHAIN[1])]).toDF(
        "filename", "text"
    )
    consumer.save("day", writes.withColumn("version", array(unix_micros(lit(START)))))
    assert [row[1:] for row in consumer.result().collect()] == [(2, 1, 0.95, 0.95, 2)]
    assert 1 <= reads.count <= 2


def test_change_feed_finds_replaced_versions_in_one_pass(
    session, tmp_path, monkeypatch
):
    index = PairIndex(session, str(tmp_path), MatchSettings(match_empty=False))
    initial_rows = [
        ("a", CHAIN[0]),
        ("emptied", CHAIN[1]),
        ("twice", random_text(2)),
        ("twice", random_text(2)),
    ]
    batches = {
        "first": [*initial_rows, (None, random_text(3)), ("copy", random_text(2))],
        "second": [("emptied", ""), ("b", CHAIN[1]), *UNRELATED],
        "third": [
            ("emptied", CHAIN[1]),
            ("b", random_text(4)),
            ("twice", random_text(5)),
            (None, random_text(6)),
        ],
    }
    for name, rows in batches.items():
        index.update(name, documents(session, rows))
    reads = ReadCounter(session, col("doc") == "other0").through(
        monkeypatch, index.signatures, "read"
    )
    assert sorted(index.changes("third").collect()) == [
        ("a", "b", "removed", 0.95, None),
        ("a", "emptied", "added", None, 0.95),
        ("copy", "twice", "removed", 1.0, None),
    ]
    assert 1 <= reads.count <= 3
