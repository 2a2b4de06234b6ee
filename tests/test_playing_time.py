"""Minutes played: substitutions, dismissals and the team reconciliation."""

from __future__ import annotations

from helpers import events, half_ends

from touchline.operators import playing_time as PT
from touchline.operators.digest import event_digest


def _mp(spark, rows):
    return PT.match_players(event_digest(events(spark, rows)))


def _minutes(mp):
    return {r["player_id"]: r["minutes"] for r in PT.match_minutes(mp).collect()}


def test_half_time_substitution(spark):
    rows = [{"player_id": p, "player": f"P{p}"} for p in range(1, 12)]
    rows += [
        {"type": "Substitution", "player_id": 11, "player": "P11", "period": 2, "substitution_replacement_id": 12,
         "substitution_replacement": "P12"},
        {"player_id": 12, "player": "P12", "period": 2, "timestamp": "00:01:00.000"},
    ] + half_ends()
    mp = _mp(spark, rows)
    minutes = _minutes(mp)
    assert minutes[1] == 90.0 and minutes[11] == 45.0 and minutes[12] == 45.0
    recon = PT.team_minutes_reconciliation(mp).collect()
    assert len(recon) == 1 and abs(recon[0]["team_minutes"] - 990.0) < 1e-9 and recon[0]["balanced"]


def test_cards_end_a_match_but_yellow_does_not(spark):
    rows = [{"player_id": p, "player": f"P{p}"} for p in range(1, 12)]
    rows += [
        {"type": "Foul Committed", "player_id": 1, "timestamp": "00:30:00.000", "foul_committed_card": "Red Card"},
        {"type": "Foul Committed", "player_id": 2, "timestamp": "00:20:00.000", "foul_committed_card": "Yellow Card"},
        {"type": "Bad Behaviour", "player_id": 3, "period": 2, "timestamp": "00:10:00.000", "bad_behaviour_card": "Second Yellow"},
    ] + half_ends()
    mp = _mp(spark, rows)
    minutes = _minutes(mp)
    assert (minutes[1], minutes[2], minutes[3]) == (30.0, 90.0, 55.0)
    recon = PT.team_minutes_reconciliation(mp).collect()[0]
    assert abs(recon["expected_minutes"] - 895.0) < 1e-9 and recon["balanced"]


def test_missing_half_end_leaves_minutes_null_but_sub_off_counts(spark):
    rows = [
        {"player_id": 1, "player": "A"},
        {"type": "Substitution", "player_id": 2, "player": "B", "timestamp": "00:20:00.000", "substitution_replacement_id": 3},
        {"type": "Half End", "period": 1, "timestamp": "00:45:00.000", "position": None},
    ]
    mp = _mp(spark, rows)
    minutes = _minutes(mp)
    assert minutes[1] is None and minutes[2] == 20.0
    assert 3 not in minutes  # a replacement without an event of their own has no appearance
    ends = PT.matches_without_end(event_digest(events(spark, rows))).collect()
    assert [(r["has_first"], r["has_second"], r["players"]) for r in ends] == [(True, False, 2)]


def test_repeated_rows_change_no_minutes_and_first_name_wins(spark):
    rows = [
        {"player_id": 7, "player": None, "timestamp": "00:00:01.000"},
        {"player_id": 7, "player": "Late Name", "timestamp": "00:10:00.000"},
        {"player_id": 7, "player": "Early Name", "timestamp": "00:05:00.000"},
        {"player_id": 7, "player": "Early Name", "timestamp": "00:05:00.000"},
    ] + half_ends()
    app = PT.appearances(_mp(spark, rows)).collect()
    assert [(r["player_id"], r["player"]) for r in app] == [(7, "Early Name")]
    assert _minutes(_mp(spark, rows))[7] == 90.0
