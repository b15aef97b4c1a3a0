"""Physical plans: filters reach the scan, no Cartesian products, no Python in the hot path."""

from __future__ import annotations

import contextlib
import io

import pytest

from quarry.plans import bibliography, reports, tickets, tournament

PURE_QUERIES = [
    tournament.run_one_goal_wins, tournament.run_bookings_by_referee, tournament.run_club_players,
    tournament.run_goals_by_position, tournament.run_strictest_referees, tournament.run_goalkeeper_captains,
    bibliography.run_prolific_conferences, bibliography.run_dual_venue_authors, bibliography.run_papers_per_decade,
    bibliography.run_top_keyword_authors, tickets.run_popular_events, tickets.run_popular_events_ci,
    tickets.run_ticket_key_conflicts, reports.run_patient_table,
    reports.run_reaction_table, reports.run_mixed_type_columns, reports.run_column_type_report,
]


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


@pytest.mark.parametrize("query", PURE_QUERIES, ids=[q.__name__[4:] for q in PURE_QUERIES])
def test_plan_shape(spark, data_root, query):
    plan = plan_text(query(spark, f"{data_root}/sf0.001"))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython",
                "FlatMapGroupsInPandas", "MapInPandas"):
        assert bad not in plan, bad


def test_year_filter_reaches_the_scan(spark, data_root):
    plan = plan_text(bibliography.run_prolific_conferences(spark, f"{data_root}/sf0.001"))
    assert "EqualTo(year,2018)" in plan
    assert "ReadSchema: struct<booktitle:string,year:string>" in plan
