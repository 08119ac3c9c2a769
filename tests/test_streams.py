"""Streams give their definition's result whatever the order, the batches and the stops."""

import os
import random
import threading
import time
from pathlib import Path

import pytest

from halfstar.definitions import get_sql_definition
from halfstar.model.features import Catalogue
from halfstar.model.fitting import fit
from halfstar.model.study import Study
from halfstar.operators.lookup import BROADCAST_SETTING
from halfstar.operators.tabulate import create_literal_table
from halfstar.sources.results import Results
from halfstar.sources.tables import SCHEMAS
from halfstar.streaming import effects, feeds, ratings, requests
from halfstar.streaming.feeds import BATCH_BYTES_SETTING, STATE_PARTITIONS_SETTING
from tests import awkward
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    connect,
    override_setting,
    work_done,
    write_table,
)

# Each stream, and the table that it writes last in a batch.
STREAMS = {
    ratings.stream_current_ratings: ratings.LIVE_RATINGS,
    ratings.stream_top_movies: ratings.MOVIE_CHARTS,
    ratings.stream_rating_sessions: ratings.SESSION_SLOTS,
    effects.stream_movie_effects: effects.FEED_TOTALS,
    effects.stream_new_user_effects: effects.NEW_USERS,
    effects.stream_daily_rmse: effects.DAILY_ERRORS,
    requests.stream_predict_requests: requests.ANSWERS,
    requests.stream_request_outcomes: requests.OUTCOMES,
}


@pytest.fixture(scope="module")
def model(spark, awkward_dir):
    return Study.read(spark, awkward_dir).model


@pytest.fixture
def live_dir(awkward_dir, tmp_path):
    """A data folder with the fixed tables, into which the live ones are still to be delivered."""
    for name in ("ratings.parquet", "movies.parquet"):
        (tmp_path / name).symlink_to(Path(awkward_dir, name))
    return tmp_path


def write_input_part(folder, part):
    """One of three files of each live table, whose rows are dealt out at random."""
    for name, rows in (
        ("rating_feed", awkward.make_rating_events()),
        ("score_requests", awkward.make_requests()),
    ):
        random.Random(5).shuffle(rows)
        write_table(folder, name, rows[part::3], part)


def test_a_late_event_joins_two_sessions(spark, tmp_path):
    write_table(
        tmp_path, "rating_feed", [(1, 7, 1, 2.0, 0), (2, 7, 1, 4.0, 3_600)], part=0
    )
    assert (
        ratings.stream_rating_sessions(spark, tmp_path, tmp_path / "out").count() == 2
    )
    write_table(
        tmp_path, "rating_feed", [(3, 7, 2, 3.0, 1_800), (1, 7, 1, 2.0, 0)], part=1
    )
    joined = ratings.stream_rating_sessions(spark, tmp_path, tmp_path / "out")
    assert_same_rows(joined, [(7, 0, 3_600, 3, 2, 3.0)])


def test_effects_can_be_read_while_the_stream_runs(spark, tmp_path):
    def wait_for_events(count):
        deadline = time.monotonic() + 120
        while not results.has(f"{effects.FEED_TOTALS.name}/*/batch-{count - 1:012d}"):
            assert time.monotonic() < deadline and running.is_alive()
            time.sleep(0.2)
        return effects.current_movie_effects(results)

    results = Results(spark, tmp_path / "out")
    write_table(tmp_path, "ratings", [(1, 1, 1.0, 0)])
    write_table(tmp_path, "rating_feed", [(1, 1, 2, 3.0, 0)], part=0)
    arguments = (spark, tmp_path, results.root, "1 second")
    running = threading.Thread(target=effects.stream_movie_effects, args=arguments)
    running.start()
    try:
        assert_same_rows(
            wait_for_events(1), [(1, 1, 0, 2.0, -1 / 3.4), (2, 1, 1, 2.0, 1 / 3.4)]
        )
        write_table(tmp_path, "rating_feed", [(2, 1, 2, 5.0, 0)], part=1)
        assert_same_rows(
            wait_for_events(2), [(1, 1, 0, 3.0, -2 / 3.4), (2, 2, 2, 3.0, 2 / 4.4)]
        )
    finally:
        for query in spark.streams.active:
            query.stop()
        running.join()


def test_landed_files_are_ingested_once_across_runs(spark, tmp_path):
    landing = tmp_path / "landing"
    out_dir = tmp_path / "out"
    landing.mkdir()
    (landing / "a.dat").write_text("1::1::2::0\n1::1::2::0\njunk\n")
    ratings.stream_ingest_rating_files(spark, landing, out_dir)
    (landing / "b.dat").write_text("1::1::5::60\n1::1::4::2678400\n")
    months = ratings.stream_ingest_rating_files(spark, landing, out_dir)
    expected = [("1970-01-01", 3, 2, 3.0), ("1970-02-01", 1, 1, 4.0)]
    assert_same_rows(
        months.withColumn("month_start", months.month_start.cast("string")), expected
    )
    quarantined = spark.read.parquet(str(out_dir / "quarantine" / "streamed_lines"))
    assert_same_rows(quarantined, [("a.dat", "junk", "bad_shape")])


def test_a_file_with_an_old_date_is_still_picked_up(spark, tmp_path):
    write_table(tmp_path, "rating_feed", [(1, 1, 1, 2.0, 0)], part=0)
    ratings.stream_current_ratings(spark, tmp_path, tmp_path / "out")
    write_table(tmp_path, "rating_feed", [(2, 2, 2, 2.0, 0)], part=1)
    os.utime(
        tmp_path / "rating_feed.parquet" / "part-0001.parquet",
        (awkward.START, awkward.START),
    )
    assert (
        ratings.stream_current_ratings(spark, tmp_path, tmp_path / "out").count() == 2
    )


@pytest.mark.parametrize(
    "job",
    [
        ratings.stream_current_ratings,
        ratings.stream_top_movies,
        ratings.stream_rating_sessions,
        requests.stream_request_outcomes,
    ],
    ids=lambda job: job.__name__,
)
def test_what_a_batch_reads_does_not_follow_the_history(
    spark, tmp_path, monkeypatch, job
):
    each_batch, n_read = feeds.each_batch, []

    def measuring(stream, process):
        def measured(batch, batch_id):
            with work_done(spark) as work:
                process(batch, batch_id)
            n_read.append(work["read"])

        return each_batch(stream, measured)

    for day in range(40):
        events = [
            (50 * day + n, n % 10, n % 25, 3.0, day * awkward.DAY + n)
            for n in range(50)
        ]
        write_table(tmp_path, "rating_feed", events, part=day)
        write_table(
            tmp_path, "score_requests", [(*e[:3], e[4]) for e in events], part=day
        )
        for path in tmp_path.glob(f"*/part-{day:04d}.parquet"):
            os.utime(path, (awkward.START + day, awkward.START + day))
    monkeypatch.setattr(feeds, "each_batch", measuring)
    with override_setting(spark, BATCH_BYTES_SETTING, "1"), override_setting(
        spark, STATE_PARTITIONS_SETTING, "1"
    ):
        result = job(spark, tmp_path, tmp_path / "out")
    assert_matches_sql(result, get_sql_definition(job), connect(tmp_path))
    # Each stretch of 16 batches has one that merges.
    assert len(n_read) == 40 and 0 < sum(n_read[24:]) <= 1.05 * sum(n_read[8:24])
    assert [p.name for p in tmp_path.glob("out/stream_progress/*/state/0/[0-9]*")] == [
        "0"
    ]


def test_a_small_batch_is_scored_without_shuffling_a_large_model(spark):
    history = spark.range(30_000).selectExpr(
        "id AS user_id", "id DIV 2 AS movie_id", "1D + id % 5 AS rating", "id AS ts"
    )
    movies = spark.range(15_000).selectExpr(
        "id AS movie_id", "'' AS title", "hex(id) AS genres"
    )
    fitted = fit(history, catalogue=Catalogue(movies))
    batch = create_literal_table(
        spark, history.take(6) + [(-1, -1, 1.0, 0)], SCHEMAS["ratings"]
    )
    expected = fitted.predict(batch, "zero").collect()
    with override_setting(spark, BROADCAST_SETTING, "20000"), work_done(spark) as work:
        assert_same_rows(fitted.narrowed_to(batch).predict(batch, "zero"), expected)
    assert work["shuffled"] < 50


def test_a_busy_pair_does_not_hand_its_history_to_every_batch(
    spark, tmp_path, monkeypatch
):
    update, n_rows = requests._update_outcomes, []

    def counting(results, concerned, batch_id):
        n_rows.append(concerned.count())
        update(results, concerned, batch_id)

    for part in range(8):
        numbers = range(20 * part, 20 * part + 20)
        write_table(
            tmp_path, "rating_feed", [(n, 1, 1, 3.0, 10 * n) for n in numbers], part
        )
        write_table(
            tmp_path, "score_requests", [(n, 1, 1, 10 * n + 5) for n in numbers], part
        )
        for path in tmp_path.glob(f"*/part-{part:04d}.parquet"):
            os.utime(path, (awkward.START + part, awkward.START + part))
    monkeypatch.setattr(requests, "_update_outcomes", counting)
    job = requests.stream_request_outcomes
    with override_setting(spark, BATCH_BYTES_SETTING, "1"):
        assert_matches_sql(
            job(spark, tmp_path), get_sql_definition(job), connect(tmp_path)
        )
    assert n_rows == [40] + [41] * 7
