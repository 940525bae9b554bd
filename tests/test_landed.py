"""Landed responses: what loads, what is rejected, and loading again.  All responses are made up for the tests."""

from __future__ import annotations

import json

from builders import load
from leaguelens.session import work_folder
from leaguelens.sources.landed import landed_contents, landed_table, load_landed_responses, read_landed_files

SCHEMA = "response_file string, endpoint string, season string, league_key string, week string, payload string, inserted_timestamp timestamp_ntz"


def responses(spark, *rows):
    """Rows of (endpoint, week, payload, load number)."""
    return spark.createDataFrame(
        [(f"f{i}", e, "2023", "1.l.1", w, p if p is None or isinstance(p, str) else json.dumps(p), load(n)) for i, (e, w, p, n) in enumerate(rows)],
        SCHEMA,
    )


def contents(df):
    return {(r.table_name, tuple((c.name, c.value) for c in r.content)): r.inserted_timestamp for r in df.collect()}


def test_rows_weeks_and_repeats(spark):
    team = {"team_key": "1.l.1.t.1", "name": " A ", "url": "", "team_id": 7}
    df = responses(
        spark,
        ("roster", "3", {"teams": [team, {**team, "week": "2"}], "rosters": None}, 2),
        ("roster", "3", {"teams": [team]}, 1),
        ("roster", "", {"teams": [team], "rosters": []}, 3),
        ("game", "5", {"game_weeks": [{"game_key": "1", "game_week": "1"}]}, 1),
    )
    store = work_folder(spark, "store")
    named = lambda week: ("teams", (("name", " A "), ("team_id", "7"), ("team_key", "1.l.1.t.1"), ("week", week)))
    want = {named("3"): load(1), named("2"): load(2), named("0"): load(3), ("game_weeks", (("game_key", "1"), ("game_week", "1"))): load(1)}
    assert contents(load_landed_responses(df, store, first=True)) == want
    assert contents(load_landed_responses(df, store)) == want
    assert spark.read.parquet(f"{store}/contents").count() == len(want)
    later = responses(spark, ("roster", "3", {"teams": [team]}, 0), ("league_preseason", "0", {"stat_groups": [{"group_name": "offense"}]}, 4))
    want |= {named("3"): load(0), ("stat_groups", (("group_name", "offense"),)): load(4)}
    assert contents(load_landed_responses(later, store)) == want == contents(landed_contents(spark, store))
    assert {(r.week, r.inserted_timestamp) for r in landed_table(spark, store, "teams").collect()} == {("3", load(0)), ("2", load(2)), ("0", load(3))}
    assert spark.read.parquet(f"{store}/responses").count() == 10


def test_rejected_whole(spark):
    good = [{"player_key": "p"}]
    bad = [
        ("player", "1", None, 1),
        ("player", "1", '{"players":[{"player_key":"p"', 1),
        ("player", "1", good, 1),
        ("unheard", "1", {"players": good}, 1),
        (None, "1", {"players": good}, 1),
        ("player", "1", {"players": good, "player_stats": []}, 1),
        ("player", "1", {"players": [*good, {"shoe_size": "9"}]}, 1),
        ("player", "1", {"error": {"message": "try later"}}, 1),
    ]
    store = work_folder(spark, "store")
    assert contents(load_landed_responses(responses(spark, *bad), store, first=True)) == {}
    rejected = spark.read.parquet(f"{store}/rejected").collect()
    assert len(rejected) == len(bad) and all(r.reason for r in rejected)


def test_reads_files(spark, tmp_path):
    folder = tmp_path / "endpoint=player" / "season=2023" / "league_key=1.l.1"
    folder.mkdir(parents=True)
    (folder / "a.json").write_text('{"players":[{"full_name":"Zoë"}]}', encoding="utf-8")
    files = read_landed_files(spark, str(tmp_path))
    row = files.first()
    assert (row.endpoint, row.season, row.league_key, row.week) == ("player", "2023", "1.l.1", None)
    (found,) = contents(load_landed_responses(files, work_folder(spark, "store"), first=True))
    assert found == ("players", (("full_name", "Zoë"),))
