"""Provider stat tables: header names, the merge and the staged lookup,
checked against brute-force versions on small tables made up for the test."""

from __future__ import annotations

from touchline.sources import provider as PV

HEADERS = [
    ("standard", 0, "", "Player"), ("standard", 1, "Unnamed: 1_level_0", "Nation"),
    ("standard", 2, "Expected", "xG"), ("standard", 3, "Expected", "npxG"), ("standard", 4, "Expected", "xAG"),
    ("standard", 5, "Progression", "PrgC"), ("standard", 6, "Progression", "PrgP"), ("standard", 7, "Progression", "PrgR"),
    ("standard", 8, "Per 90 Minutes", "G+A-PK"), ("standard", 9, "Per 90 Minutes", "xG"),
    ("shooting", 0, "", "Player"), ("shooting", 1, "Standard", "SoT%"), ("shooting", 2, "Expected", "xG"),
    ("shooting", 3, "Standard", "Sh/90"), ("shooting", 4, "Standard", "SoT%"),
]


def _headers(spark):
    return spark.createDataFrame(HEADERS, "stat_table string, col_pos int, header_group string, header_stat string")


def test_header_names(spark):
    got = {(r["stat_table"], r["col_pos"]): (r["name"], r["keep"]) for r in PV.flatten_stat_headers(_headers(spark)).collect()}
    assert got[("standard", 1)] == ("nation", True)
    assert got[("standard", 2)] == ("expected_xg", True)
    assert got[("standard", 8)] == ("per_90_minutes_g_plus_a_pk", True)
    assert got[("shooting", 1)] == ("standard_sot_pct", True) and got[("shooting", 4)] == ("standard_sot_pct", False)
    assert got[("shooting", 3)] == ("standard_sh_90", True)


def test_coverage_gate(spark):
    audit = {(r["stat_table"], r["wanted"]): (r["found"], r["group_present"], r["gate"]) for r in PV.metric_coverage_audit(_headers(spark)).collect()}
    assert audit[("standard", "PrgR")] == (True, True, True)
    assert audit[("shooting", "xG")] == (True, True, False) and audit[("shooting", "PrgC")] == (False, False, False)
    assert PV.merge_gate_open(PV.metric_coverage_audit(_headers(spark))).first()["proceed"] is True


def test_merge_matches_brute_force(spark):
    rows = [
        ("standard", "L1", "24", "Reds", "Ana", ["Ana", "x", "0.5", "0.4", "0.1", "3", "4", "5", "1.0", "0.2"]),
        ("standard", "L1", "24", "Blues", "Ana", ["Ana", "x", "0.7", "0.6", "0.2", "1", "1", "1", "2.0", "0.3"]),
        ("shooting", "L1", "24", "Reds", "Ana", ["Ana", "40.0", "9.9", "1.5", "41.0"]),
        ("shooting", "L1", "24", "Reds", "Bo", ["Bo", "20.0"]),
    ]
    df = spark.createDataFrame(rows, "stat_table string, league string, season string, team string, player string, cells array<string>")
    headers = _headers(spark)
    names = PV.merged_column_names(headers)
    merged = {(r["team"], r["player"]): r.asDict() for r in PV.merge_provider_stat_tables(headers, df, names).collect()}
    assert names[:3] == ["player", "nation", "expected_xg"] and "standard_sot_pct" in names
    # Brute force: the first table supplies a name; later tables add only new names.
    assert merged[("Reds", "Ana")]["expected_xg"] == "0.5" and merged[("Reds", "Ana")]["standard_sot_pct"] == "40.0"
    assert merged[("Blues", "Ana")]["expected_xg"] == "0.7" and merged[("Blues", "Ana")]["standard_sot_pct"] is None
    assert merged[("Reds", "Bo")]["expected_xg"] is None and merged[("Reds", "Bo")]["standard_sh_90"] is None
    assert len(merged) == 3


def test_lookup_stages(spark):
    merged = spark.createDataFrame(
        [("ENG-Premier", "24", "Reds", "Ana Lú"), ("ESP-Liga", "24", "Blues", "Ana Lu"), ("ESP-Liga", "24", "Blues", "Arno"), ("ESP-Liga", "24", "Blues", "bo")],
        "league string, season string, team string, player string",
    )
    one = [tuple(r) for r in PV.multi_field_player_lookup(merged, "ANA", "reds", "premier").collect()]
    assert one == [(1, "ENG-Premier", "24", "Reds", "Ana Lú")]
    two = sorted(tuple(r) for r in PV.multi_field_player_lookup(merged, "ana l", "greens", "").collect())
    assert two == [(2, "ENG-Premier", "24", "Reds", "Ana Lú"), (2, "ESP-Liga", "24", "Blues", "Ana Lu")]
    three = sorted(tuple(r) for r in PV.multi_field_player_lookup(merged, "Axel", "", "").collect())
    assert three == [(3, None, None, None, "Ana Lu"), (3, None, None, None, "Ana Lú"), (3, None, None, None, "Arno")]
