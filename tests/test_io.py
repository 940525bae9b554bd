"""Sinks, payload routing, streams and plan shape."""

from __future__ import annotations

import glob
import json
import os
import random
import tempfile
import threading

import pytest
from pyspark.sql import functions as F

from builders import MATCHUP_COLS, load, team, teams_frame, text_frame
from leaguelens import jobs
from leaguelens.plans.standings import weekly_rankings
from leaguelens.sources.files import csv_round_trip
from leaguelens.streaming.standings import published_schema, published_standings, read_published, stream_standings
from leaguelens.tables import Tables, load_tables


def test_csv_keeps_text_byte_for_byte(spark):
    tricky = [
        ("1", 'say "hi"', "line one\nline two", load(1)),
        ("2", "  leading spaces", "émoji 🏈 and ünïcode", load(2)),
        ("3", "", None, load(3)),
        ("4", "x" * 5000, ",;|", load(4)),
    ]
    df = text_frame(spark, ["week", "a", "b"], tricky)
    back = csv_round_trip(df, tempfile.mkdtemp(prefix="csv-") + "/out")
    want = sorted((w, a or None, b or None, ts) for w, a, b, ts in tricky)
    assert sorted(tuple(r) for r in back.collect()) == want


def _payloads(spark, rows):
    return spark.createDataFrame(
        rows, "endpoint string, payload string, season string, league_key string, week string, inserted_timestamp timestamp_ntz"
    )


def test_stream_standings_equal_batch_after_restart(spark):
    lg = "423.l.3"
    m = text_frame(spark, MATCHUP_COLS, [
        ("1", team(lg, 1), team(lg, 2), lg, "50.00", "40.00", "", load(1)),
        ("1", team(lg, 1), team(lg, 2), lg, "50.00", "60.00", "", load(3)),
        ("2", team(lg, 1), team(lg, 2), lg, "70.00", "70.00", "", load(4)),
    ])
    tm = teams_frame(spark, lg, 2, range(1, 3), load(0))
    base = tempfile.mkdtemp(prefix="stream-")
    schemas = {"matchups": m.schema, "teams": tm.schema}
    landing = {"matchups": f"{base}/land/matchups", "teams": f"{base}/land/teams"}
    tm.write.mode("append").parquet(landing["teams"])
    m.where(F.col("inserted_timestamp") >= load(3)).write.mode("append").parquet(landing["matchups"])
    stream_standings(spark, landing, schemas, base, f"{base}/ckpt")
    m.where(F.col("inserted_timestamp") < load(3)).write.mode("append").parquet(landing["matchups"])
    stream_standings(spark, landing, schemas, base, f"{base}/ckpt")
    got = sorted(read_published(spark, f"{base}/published", published_schema()).collect())
    want = sorted(published_standings(Tables.of(spark, matchups=m, teams=tm)).collect())
    assert got == want and len(got) == 4


def test_stream_standings_in_any_arrival_order(spark):
    lg = "423.l.4"
    # scores that return to an earlier value, identical polls, and two contents with one load time
    polls = [("50.00", 1), ("50.00", 2), ("61.00", 3), ("50.00", 4), ("50.00", 5), ("50.00", 6), ("48.00", 6)]
    rows = [("1", team(lg, 1), team(lg, 2), lg, points, "49.00", "", load(n)) for points, n in polls]
    rows.append(("2", team(lg, 2), team(lg, 1), lg, "70.00", "71.00", "", load(2)))
    tm = teams_frame(spark, lg, 2, range(1, 3), load(0))
    m = text_frame(spark, MATCHUP_COLS, rows)
    want = sorted(published_standings(Tables.of(spark, matchups=m, teams=tm)).collect())
    for seed in (1, 2):
        random.Random(seed).shuffle(rows)
        base = tempfile.mkdtemp(prefix="stream-")
        landing = {"matchups": f"{base}/land/matchups", "teams": f"{base}/land/teams"}
        tm.write.parquet(landing["teams"])
        for part in (rows[:2], rows[2:5], rows[5:]):
            text_frame(spark, MATCHUP_COLS, part).coalesce(1).write.mode("append").parquet(landing["matchups"])
            stream_standings(spark, landing, {"matchups": m.schema, "teams": tm.schema}, base, f"{base}/ckpt")
        assert sorted(read_published(spark, f"{base}/published", published_schema()).collect()) == want


PLAN_VIEWS = ["weekly_rankings", "player_stats_points", "matchup_team_box", "league_transactions", "draft_picks",
              "roster_team_week", "winners_bracket", "league_document"]


@pytest.mark.parametrize("name", PLAN_VIEWS)
def test_views_plan_without_python_or_nested_loops(spark, sf_small, name):
    plan = getattr(jobs, name)(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    for bad in ("BatchEvalPython", "ArrowEvalPython", "BroadcastNestedLoopJoin", "CartesianProduct"):
        assert bad not in plan, f"{name} plans {bad}"


def test_weekly_rankings_shuffles_matchups_once_per_window_chain(spark, sf_small):
    plan = weekly_rankings(Tables(spark, sf_small))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Window ") >= 3


def test_keyed_directory_reads_lines_and_whole_files(spark):
    import json
    import os

    from leaguelens.sources.player_feed import read_json_keyed, split_player_directory

    folder = tempfile.mkdtemp(prefix="dir-")
    # Made-up directory entries for the test.
    doc = {"11": {"first_name": "A", "fantasy_positions": ["QB", "RB"], "metadata": {"injury_override_x_1": "Out"}},
           "12": {"first_name": "B", "fantasy_positions": None}}
    with open(os.path.join(folder, "whole.json"), "w") as f:
        json.dump(doc, f, indent=2)
    entries = read_json_keyed(spark, folder, whole_file=True)
    parts = split_player_directory(entries, 3)
    info = {r.sleeper_id: r.fields for r in parts["info"].collect()}
    meta = {r.sleeper_id: r.metadata for r in parts["metadata"].collect()}
    assert info["11"]["fantasy_positions"] == "QB, RB" and info["11"]["first_name"] == "A"
    assert meta["11"] == {"injury_override": "x_1", "sleeper_id": "11", "week": "3"}
    assert meta["12"] == {"sleeper_id": "12", "week": "3"}


def test_scans_read_only_the_columns_a_view_uses(spark, sf_small):
    import re

    cases = {
        "weekly_rankings": ("matchup_recap_title", "team_logo_url"),
        "player_week_points": ("total_points_text_unused",),
        "matchup_team_roster": ("injury_note", "editorial_team_full_name"),
        "league_transaction": ("tradee_team_name", "trader_team_name"),
        "league_headers": ("password", "edit_key", "sendbird_channel_url"),
    }
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    for name, unused in cases.items():
        plan = getattr(jobs, name)(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
        schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan) or re.findall(r"struct<([^>]*)>", plan)
        read = ",".join(schemas)
        assert schemas, name
        for col in unused:
            assert f"{col}:" not in read, f"{name} reads {col}"


def test_feed_load_refreshes_only_its_weeks(spark):
    import json
    import os

    from leaguelens.sources.player_feed import load_player_feed

    base = tempfile.mkdtemp(prefix="feed-")
    folder = os.path.join(base, "tables")

    def land(week: int) -> tuple[str, str]:
        # Made-up projection and directory entries for the test.
        proj = os.path.join(base, f"proj{week}")
        directory = os.path.join(base, f"dir{week}")
        os.makedirs(proj)
        os.makedirs(directory)
        with open(os.path.join(proj, "p.json"), "w") as f:
            json.dump([{"player_id": "p1", "week": str(week), "player": {"first_name": "A"}, "stats": {"rec": 1.0}}], f)
        with open(os.path.join(directory, "d.json"), "w") as f:
            f.write(json.dumps({"p1": {"first_name": "A"}}) + "\n")
        return proj, directory

    p3, d3 = land(3)
    load_player_feed(spark, p3, d3, folder, F.lit(dt_at(2023, 9, 26)))
    again = load_player_feed(spark, p3, d3, folder, F.lit(dt_at(2023, 9, 26)))
    assert again["projection_info"].count() == 1
    p4, d4 = land(4)
    out = load_player_feed(spark, p4, d4, folder, F.lit(dt_at(2023, 10, 3)))
    assert sorted(r.week for r in out["projection_info"].collect()) == ["3", "4"]
    versions = sorted(os.listdir(os.path.join(folder, "current", "projection_info")))
    parts = [sorted(d for d in os.listdir(os.path.join(folder, "current", "projection_info", v)) if d.startswith("part="))
             for v in versions]
    assert parts == [["part=2023w3"], ["part=2023w3"], ["part=2023w4"]]


def test_feed_load_keeps_returning_values_and_seasons_apart(spark):
    import json
    import os

    from leaguelens.sources.player_feed import load_player_feed

    base = tempfile.mkdtemp(prefix="feed-")
    # Made-up injury reports: a status that comes back, then the same week a year later.
    loads = [((2023, 9, 20), "Out"), ((2023, 9, 21), "Questionable"), ((2023, 9, 22), "Out"), ((2023, 9, 23), "Out"), ((2024, 9, 18), "Out")]
    for n, (day, status) in enumerate(loads):
        proj, directory = os.path.join(base, f"proj{n}"), os.path.join(base, f"dir{n}")
        os.makedirs(proj)
        os.makedirs(directory)
        with open(os.path.join(proj, "p.json"), "w") as f:
            json.dump([{"player_id": "p1", "week": "3", "player": {"injury_status": status}, "stats": {"rec": 1.0}}], f)
        with open(os.path.join(directory, "d.json"), "w") as f:
            f.write(json.dumps({"p1": {"injury_status": status}}) + "\n")
        out = load_player_feed(spark, proj, directory, os.path.join(base, "tables"), F.lit(dt_at(*day)))
    assert all({"season", "week"} <= set(df.columns) for df in out.values())
    rows = sorted(out["projection_player"].collect(), key=lambda r: r.inserted_timestamp)
    assert [(r.season, r.injury_status) for r in rows] == [("2023", "Out"), ("2023", "Questionable"), ("2023", "Out"), ("2024", "Out")]
    assert sorted(r.season for r in out["projection_stats"].collect()) == ["2023", "2024"]


def dt_at(y: int, m: int, d: int):
    import datetime as dt

    return dt.datetime(y, m, d, 23, 0)


def test_published_documents_are_whole_and_ordered(spark, sf_small):
    from leaguelens.plans.catalog import DOCUMENT_FAMILIES, build_views, publish_league_documents
    from leaguelens.session import work_folder

    t = load_tables(spark, sf_small)
    folder = work_folder(spark, "documents-test")
    counts = {r.family: (r.path, r.documents) for r in publish_league_documents(t, folder).collect()}
    assert set(counts) == set(DOCUMENT_FAMILIES)
    views = build_views(load_tables(spark, sf_small), shared_folder=f"{folder}/_check")
    for family, view in DOCUMENT_FAMILIES.items():
        path, n = counts[family]
        want = views[view]
        assert n == want.count(), family
        first = want.columns[0]
        written = [json.loads(line)[first] for line in (r.value for r in spark.read.text(path).collect())]
        # part files are read back in name order, which is the written order
        files = sorted(glob.glob(os.path.join(path, "part-*")))
        in_order = [json.loads(line)[first] for f in files for line in open(f)]
        assert sorted(written, key=lambda v: (v is None, v)) == sorted(
            [r[0] for r in want.select(first).collect()], key=lambda v: (v is None, v)
        ), family
        assert in_order == sorted(in_order, key=lambda v: (v is None, v)), family
