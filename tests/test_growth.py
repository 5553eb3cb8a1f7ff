"""Check that shuffle size stays within a few times the input and excludes false-positive candidates."""

import random
import threading
import tracemalloc
from contextlib import contextmanager, suppress
from itertools import product
from pathlib import Path
from unittest.mock import Mock

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, lit

from tests.support.awkward_rows import START, near_duplicate_chain
from textkin import storage
from textkin.functions import minhash
from textkin.jobs import evaluation, folder_runs, ingestion
from textkin.operators import (
    banding,
    matching,
    skew,
    word_sets,
)
from textkin.settings import WordSetSettings
from textkin.sources.pair_index import PairIndex
from textkin.sources.store import DocumentStore
from textkin.streaming import batch_pairs, corpus_pairs

NUM_TEXTS = 1_500


@pytest.fixture
def session(spark):
    """Return a session with auto-broadcast joins disabled to simulate large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


def generate_unrelated_texts(vocab_size=300, seed=1):
    """Generate synthetic 30-word texts. A smaller vocabulary causes more random collisions."""
    words = ["x" + "".join(letters) for letters in product("bcdfghjklm", repeat=4)][
        :vocab_size
    ]
    rng = random.Random(seed)
    return [" ".join(rng.sample(words, 30)) for _ in range(NUM_TEXTS)]


def named(session, texts, prefix="doc"):
    rows = [(f"{prefix}{i}.txt", text) for i, text in enumerate(texts)]
    return session.createDataFrame(rows, "doc string, text string")


@contextmanager
def shuffling_at_most(session, bytes_per_text):
    disk_manager = (
        session._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    )

    def list_shuffle_files():
        return {
            file
            for root in disk_manager.localDirsString()
            for file in Path(root).glob("*/*.data")
        }

    existing_files = list_shuffle_files()
    yield
    total_bytes = 0
    for file in list_shuffle_files() - existing_files:
        try:
            total_bytes += file.stat().st_size
        except FileNotFoundError:
            continue
    assert total_bytes / NUM_TEXTS <= bytes_per_text


def test_word_set_search_does_not_shuffle_band_keys_or_candidates(session):
    with shuffling_at_most(session, 1_500):
        pairs = word_sets.find_similar_pairs(named(session, generate_unrelated_texts()))
        assert min(pair.similarity for pair in pairs.collect()) > 0.2


def test_similar_lines_shuffle_size_stays_close_to_input_size(session, tmp_path):
    rows = [
        (f"{i}.txt", START, text.encode())
        for i, text in enumerate(generate_unrelated_texts())
    ]
    files = session.createDataFrame(
        rows, "path string, modified_at timestamp, content binary"
    )
    with shuffling_at_most(session, 2_000):
        assert folder_runs.find_similar_lines(session, files, str(tmp_path)).collect()


def test_large_batch_is_linked_and_counted_without_shuffling_index(session, tmp_path):
    index = PairIndex(session, str(tmp_path))
    chain = near_duplicate_chain(1, 9, step=1)
    first_batch = named(session, [*chain[:5], *generate_unrelated_texts(10_000)])
    second_batch = named(
        session, [*chain[4:8], *generate_unrelated_texts(10_000, seed=2)], "new"
    )
    second_batch = second_batch.union(named(session, chain[8:]))
    index.update("first", first_batch)
    with shuffling_at_most(session, 2_500):
        index.update("second", second_batch)
        counts = index.results().counts.collect()
    rebuilt = banding.build_index(
        first_batch.filter("doc != 'doc0.txt'").union(second_batch)
    )
    assert (
        counts
        == matching.compute_run_counts(
            rebuilt, matching.score_candidate_links(rebuilt), 0.5
        ).collect()
    )


def test_links_without_band_bits_give_same_counts(spark, tmp_path, monkeypatch):
    index = PairIndex(spark, str(tmp_path))
    index.update("first", named(spark, near_duplicate_chain(1, 6, step=1)))
    counts = index.results().counts.collect()
    links_without_bands = index.links.read().withColumn(
        "band_bits", lit(None).cast("long")
    )
    monkeypatch.setattr(index.links, "read", lambda: links_without_bands)
    assert index.results().counts.collect() == counts


def test_reading_current_store_does_not_shuffle_texts(session, tmp_path):
    texts = generate_unrelated_texts(10_000)
    corpus = named(session, texts).toDF("filename", "text")
    store = DocumentStore(session, str(tmp_path)).seed(corpus)
    store.replace("change", named(session, ["new"]).toDF("filename", "text"))
    with shuffling_at_most(session, 80):
        current = store.current()
        assert sorted(row.text for row in current.collect()) == sorted(
            ["new", *texts[1:]]
        )


def create_messages_df(session):
    rows = [
        (i, START, f"doc{i % 1_000}", text)
        for i, text in enumerate(generate_unrelated_texts())
    ]
    return session.createDataFrame(rows, ["msg_offset", "sent_at", "doc_id", "text"])


def test_topic_batch_is_published_within_shuffle_budget(session, tmp_path):
    consumer = batch_pairs.LatestResultsPublisher(session, str(tmp_path))
    with shuffling_at_most(session, 2_000):
        consumer.handle("batch", create_messages_df(session))
    assert list(tmp_path.glob("pairs/*/*.zstd.parquet"))


def test_batch_matcher_does_not_shuffle_band_keys(session, tmp_path):
    consumer = batch_pairs.BatchMatcher(session, str(tmp_path))
    with shuffling_at_most(session, 2_000):
        consumer.handle("batch", create_messages_df(session))
    assert {pair.doc1 < pair.doc2 for pair in consumer.result().collect()} == {True}


def test_all_latest_lines_are_published_within_shuffle_budget(session, tmp_path):
    consumer = batch_pairs.LatestResultsPublisher(session, str(tmp_path))
    with shuffling_at_most(session, 2_000):
        consumer.handle("batch", create_messages_df(session))
    lines = session.read.text(str(tmp_path / batch_pairs.LINES_FILE)).collect()
    assert sorted(lines) == sorted(consumer.result().select("line").collect()) != []


def test_distance_join_finds_equal_sets_without_shuffling_band_keys(session):
    texts = generate_unrelated_texts()
    left = named(session, [texts[7], *generate_unrelated_texts(seed=2)], "short")
    with shuffling_at_most(session, 2_000):
        pairs = word_sets.distance_join(left, named(session, texts))
        assert pairs.collect() == [("short0.txt", "doc7.txt", 0.0)]


def test_change_feed_shuffles_only_matches_of_changed_documents(session, tmp_path):
    index = PairIndex(session, str(tmp_path))
    texts = generate_unrelated_texts(10_000)
    index.update("first", named(session, texts))
    index.update("second", named(session, [texts[7]]))
    with shuffling_at_most(session, 30):
        changes = index.changes("second")
        assert changes.collect() == [("doc0.txt", "doc7.txt", "added", None, 1.0)]


def test_distance_self_join_does_not_shuffle_band_keys(session):
    with shuffling_at_most(session, 1_100):
        pairs = word_sets.distance_self_join(named(session, generate_unrelated_texts()))
        assert len(pairs.collect()) == NUM_TEXTS


def test_evaluation_does_not_shuffle_false_positive_candidates(session, tmp_path):
    with shuffling_at_most(session, 5_000):
        summary = evaluation.evaluate(
            named(session, generate_unrelated_texts(60)), str(tmp_path)
        )
    assert summary.first().documents == NUM_TEXTS


def test_alerts_for_large_batch_shuffle_only_potential_matches(session, tmp_path):
    texts = generate_unrelated_texts(10_000)
    stored_index = banding.build_index(named(session, texts))
    consumer = corpus_pairs.DuplicateAlerter(session, str(tmp_path), stored_index)
    batch = named(
        session, [texts[7], *generate_unrelated_texts(10_000, seed=2)], "new"
    ).selectExpr(
        "struct(1L AS msg_offset, doc AS doc_id, doc AS filename) AS doc", "text"
    )
    with shuffling_at_most(session, 1_200):
        consumer.handle("batch", batch)
    assert consumer.result().collect() == [(1, "new0.txt", "doc7.txt", 1.0)]


def test_large_import_refreshes_pairs_without_shuffling_index(session, tmp_path):
    texts = generate_unrelated_texts(10_000)
    corpus = named(session, texts).toDF("filename", "text")
    store = DocumentStore(session, str(tmp_path / "store")).seed(corpus)
    index = PairIndex(session, str(tmp_path / "index"))
    index.follow(store)
    files = named(
        session, [texts[7], *generate_unrelated_texts(10_000, seed=2)], "new"
    ).selectExpr(
        "doc AS path",
        "timestamp_seconds(0) AS modified_at",
        "CAST(text AS binary) AS content",
    )
    with shuffling_at_most(session, 2_500):
        changes = ingestion.refresh_pairs(files, store, index)
        assert changes.collect() == [("doc7.txt", "new0.txt", "added", None, 1.0)]


def test_md5_signature_bounds_peak_memory_on_large_batch(monkeypatch):
    monkeypatch.setattr(F, "arrow_udf", lambda _: lambda func: func)
    shingle_sets = pa.array(
        [[f"{row} {i}" for i in range(50)] for row in range(10_000)]
    )
    tracemalloc.start()
    try:
        signatures = minhash.md5_signature(shingle_sets, 2)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 35_000_000
    assert signatures[-5:] == minhash.md5_signature(shingle_sets[-5:], 2)


def test_md5_signature_releases_unused_memory_after_each_batch(monkeypatch):
    pool = Mock(wraps=pa.default_memory_pool())
    monkeypatch.setattr(F, "arrow_udf", lambda _: lambda func: func)
    monkeypatch.setattr(pa, "default_memory_pool", lambda: pool)
    minhash.md5_signature(pa.array([["one shingle"]]))
    pool.release_unused.assert_called_once()


@contextmanager
def shuffling_in_all(session, bytes_per_text):
    """Like ``shuffling_at_most``, but also count shuffle files that Spark cleans up mid-run."""
    disk_manager = (
        session._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    )
    roots = [Path(root) for root in disk_manager.localDirsString()]
    sizes = {}
    stop_event = threading.Event()

    def list_shuffle_files():
        return {file for root in roots for file in root.glob("*/*.data")}

    def poll_file_sizes(existing_files):
        is_last_poll = False
        while not is_last_poll:
            is_last_poll = stop_event.wait(0.02)
            for file in list_shuffle_files() - existing_files:
                with suppress(FileNotFoundError):
                    sizes[file] = file.stat().st_size

    poller = threading.Thread(target=poll_file_sizes, args=[list_shuffle_files()])
    poller.start()
    try:
        yield
    finally:
        stop_event.set()
        poller.join()
    assert sum(sizes.values()) / NUM_TEXTS <= bytes_per_text


def write_split_table(df, path, num_files=2):
    """Write evenly sized Parquet files, one per core by default, and read them back."""
    df.repartition(num_files).write.parquet(str(path))
    return df.sparkSession.read.parquet(str(path))


def test_staged_batch_is_matched_with_single_shuffle_of_words(session, tmp_path):
    messages = create_messages_df(session)
    duplicates = messages.filter("msg_offset < 50").withColumn(
        "msg_offset", col("msg_offset") + NUM_TEXTS
    )
    consumer, baseline = (
        batch_pairs.BatchMatcher(session, str(tmp_path / name)) for name in "ab"
    )
    baseline.handle("batch", messages)
    staged_batch = write_split_table(messages.union(duplicates), tmp_path / "landed")
    with shuffling_in_all(session, 400):
        consumer.handle("batch", staged_batch)
    assert (
        sorted(consumer.result().collect()) == sorted(baseline.result().collect()) != []
    )


def test_scan_is_balanced_only_when_evenly_partitioned(session, tmp_path):
    corpus = named(session, generate_unrelated_texts())
    balanced = write_split_table(corpus, tmp_path / "even")
    assert skew.is_scan_balanced(balanced.filter("text IS NOT NULL"))
    assert not skew.is_scan_balanced(balanced.limit(NUM_TEXTS))
    session.conf.set("spark.sql.files.maxPartitionBytes", "16k")
    assert not skew.is_scan_balanced(
        write_split_table(corpus, tmp_path / "one_row_group", 1)
    )


def test_pairs_are_published_in_order_with_bounded_task_size(
    session, tmp_path, monkeypatch
):
    monkeypatch.setattr(batch_pairs, "PAIRS_PER_TASK", 300, raising=False)
    consumer = batch_pairs.LatestResultsPublisher(session, str(tmp_path))
    messages = create_messages_df(session).filter("msg_offset < 60")
    consumer.handle(
        "batch", messages.withColumn("text", expr("'red fox ' || msg_offset % 3"))
    )
    files = sorted((tmp_path / batch_pairs.LINES_FILE).glob("part-*"))
    parts = [file.read_text().splitlines() for file in files]
    sorted_pairs = (
        consumer.result().orderBy(desc("similarity"), "doc1", "doc2").collect()
    )
    assert [line for part in parts for line in part] == [
        pair.line for pair in sorted_pairs
    ]
    assert max(map(len, parts)) < 600 < len(sorted_pairs) == 60 * 59 // 2


def test_publishing_leaves_no_temp_files_or_cached_pairs(session, tmp_path):
    shared_dir = Path(storage.get_shared_folder(session).removeprefix("file:"))
    pairs = session.createDataFrame(
        [(START.date(), 1, 2, "a", "b", 0.5)],
        ["batch_date", "offset1", "offset2", "doc1", "doc2", "similarity"],
    )
    existing_paths = set(shared_dir.iterdir())
    batch_pairs.LatestResultsPublisher(session, str(tmp_path)).keep("batch", pairs)
    assert set(shared_dir.iterdir()) <= existing_paths
    assert not pairs.storageLevel.useMemory


def test_distance_join_does_not_shuffle_texts_too_long_to_match(session, tmp_path):
    texts = [*generate_unrelated_texts(10_000), "a b c d e f g", "a b c d e f g h"]
    corpus = write_split_table(named(session, texts), tmp_path / "corpus")
    high_recall_settings = WordSetSettings(above=0.4, tables=40, rows=1)
    with shuffling_in_all(session, 40):
        pairs = word_sets.distance_join(
            named(session, ["a b c"], "short"), corpus, high_recall_settings
        )
        assert pairs.collect() == [("short0.txt", f"doc{NUM_TEXTS}.txt", 1 - 3 / 7)]
    assert (
        word_sets.distance_join(named(session, ["a"], "short"), corpus).collect() == []
    )


def test_self_join_pairs_duplicates_without_shuffling_unique_texts(
    session, tmp_path, monkeypatch
):
    monkeypatch.setattr(skew, "TILE_ROWS", 4)
    unique_texts = [
        text.split()[0] + str(i) for i, text in enumerate(generate_unrelated_texts())
    ]
    corpus = write_split_table(
        named(session, ["hot"] * 30 + ["warm"] * 3 + unique_texts), tmp_path / "corpus"
    )
    with shuffling_in_all(session, 100):
        pairs = word_sets.distance_self_join(corpus).collect()
    names = [f"doc{i}.txt" for i in range(33 + NUM_TEXTS)]
    groups = [names[:30], names[30:33], *([name] for name in names[33:])]
    expected = [
        (doc1, doc2, 0.0) for group in groups for doc1, doc2 in product(group, group)
    ]
    assert sorted(pairs) == sorted(expected)


def test_import_does_not_shuffle_texts_with_new_filenames(session, tmp_path):
    schema = "filename string, text string"
    texts = generate_unrelated_texts(10_000)
    initial_rows = [("same", "one"), ("edited", "two"), ("emptied", "three")]
    store = DocumentStore(session, str(tmp_path / "store"))
    uploads = session.createDataFrame(initial_rows, schema).selectExpr(
        "*", "array(7L) AS version"
    )
    store.upsert("first", uploads)
    changes = [
        ("same", "one"),
        ("edited", "four"),
        ("emptied", None),
        ("unreadable", None),
    ]
    files = session.createDataFrame(changes, schema).union(named(session, texts))
    files = write_split_table(files, tmp_path / "files")
    with shuffling_in_all(session, 80):
        written = store.replace("import", files).select(
            "filename", "text", "versions.time"
        )
    assert sorted(written.collect()) == sorted(
        [("edited", "four", [7]), ("emptied", None, [7])]
        + [(f"doc{i}.txt", text, None) for i, text in enumerate(texts)]
    )
