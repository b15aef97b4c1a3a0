"""Match scores against a plain settlement of the same records, and CSV lines against their reader."""

import re

import pytest

from quarry.plans.tournament import MONTHS, Tables, match_score_repair
from quarry.sources.csv_lines import headered_lines, headered_rows


def plain_scores(files):
    rows = {}
    for row in sorted(headered_rows(files).collect(), key=lambda row: (row.path, row.line_no)):
        rows.setdefault(row.path.split("/")[0], []).append(dict(zip(row.header, row.fields)))
    number = lambda text: int(text) if text and text.lstrip("-").isdigit() else None
    settled = set()
    for match in {number(row["match_no"]) for row in rows.get("match_mast", [])}:
        own = {name: [row for row in found if number(row.get("match_no")) == match] for name, found in rows.items()}
        details = own.get("match_details", [])
        teams = [number(row["team_id"]) for row in details]
        if len(own["match_mast"]) != 1 or len(teams) != 2 or None in (match, *teams) or teams[0] == teams[1]:
            continue
        written, given = own["match_mast"][0]["goal_score"], []
        if found := re.fullmatch("([0-9]+)-([0-9]+)", written or ""):
            given.append((int(found[1]), int(found[2])))
        elif (found := re.fullmatch("([0-9]{1,2})-([A-Z][a-z]{2})", written or "")) and found[2] in MONTHS:
            given.append((MONTHS.index(found[2]) + 1, int(found[1])))
        goals = tuple(number(row["goal_score"]) for row in details)
        given += [goals] if None not in goals else []
        counted = [0, 0]
        for goal in own.get("goal_details", []):
            if number(goal["team_id"]) in teams:
                counted[teams.index(number(goal["team_id"])) ^ (goal["goal_type"] == "O")] += 1
        given.append(tuple(counted))
        best = max(given, key=given.count)
        n = given.count(best)
        settled.add((match, *teams, written, *(best if n > 1 else (None, None)), n if n > 1 else 0))
    return settled


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_match_scores(spark, data_root, scale):
    files = spark.read.parquet(f"{data_root}/{scale}/tournament_files.parquet")
    got, want = {tuple(row) for row in match_score_repair(files).collect()}, plain_scores(files)
    assert got == want and len({row[-1] for row in want}) > 1


def test_lines_read_back(spark):
    rows = [(1, 'O"Neil, "Jo"'), (2, None), (3, '"'), (4, " é "), (4, " é "), (None, "x")]
    coaches = spark.createDataFrame(rows, "coach_id long, coach_name string")
    read = Tables(headered_lines(coaches.repartition(3), "coach_mast")).coach_mast
    assert sorted(map(repr, read.collect())) == sorted(map(repr, coaches.collect()))
    assert headered_lines(coaches.limit(0), "coach_mast").collect()[0].line == "coach_id,coach_name"
