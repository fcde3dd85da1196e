"""Rosters, collision triage, player ids and fuzzy candidate pairs."""

from __future__ import annotations

import itertools
import random

from matchday.operators import identity

ROSTER = (
    "season string, element int, name string, name_key string, team string, position string, "
    "total_minutes bigint, first_gw int, last_gw int"
)


def test_triage_verdicts(spark):
    # Made-up players: one key per verdict.
    rows = [
        ("s", 1, "A", "k1", "X", "DEF", 10, 1, 9), ("s", 2, "A", "k1", "Y", "MID", 10, 1, 9),
        ("s", 3, "B", "k2", "X", "DEF", 10, 1, 9), ("s", 4, "B", "k2", "Y", "DEF", 10, 1, 9),
        ("s", 5, "C", "k3", "X", "DEF", 0, 1, 9), ("s", 6, "C", "k3", "X", "DEF", 10, 1, 9),
        ("s", 7, "D", "k4", "X", "DEF", 10, 1, 4), ("s", 8, "D", "k4", "X", "DEF", 10, 5, 9),
        ("s", 9, "E", "k5", "X", "DEF", 10, 1, 9), ("s", 10, "E", "k5", "X", "DEF", 10, 3, 7),
        ("s", 11, "F", "k6", "X", "DEF", 10, 1, 9),
    ]
    tri = {r.name_key: r.verdict for r in identity.name_collision_triage(spark.createDataFrame(rows, ROSTER)).collect()}
    assert tri == {
        "k1": "SPLIT_club_and_position", "k2": "SPLIT_same_position", "k3": "MERGE_one_never_played",
        "k4": "MERGE_disjoint_spells", "k5": "REVIEW",
    }


def test_three_uid_forms_overrides_and_aliases(spark):
    rows = [
        # k collides in 2020-21 and is separated by position: suffixed in every season.
        ("2020-21", 1, "n", "abo_dervan", "Spurs", "DEF", 1, 1, 9), ("2020-21", 2, "n", "abo_dervan", "Reds", "MID", 1, 1, 9),
        ("2021-22", 3, "n", "abo_dervan", "Spurs", "DEF", 1, 1, 9),
        # j collides with the same position: club goes into the suffix as well.
        ("2021-22", 4, "n", "ula_tem", "Spurs", "FWD", 1, 1, 9), ("2021-22", 5, "n", "ula_tem", "Man Utd", "FWD", 1, 1, 9),
        ("2021-22", 6, "n", "solo_player", None, None, 1, 1, 9),
        ("2021-22", 7, "n", "wim_starrel", "X", "DEF", 1, 1, 9),
    ]
    roster = spark.createDataFrame(rows, ROSTER)
    overrides = spark.createDataFrame([("2021-22", 6, "solo_override")], "season string, element bigint, player_uid string")
    aliases = spark.createDataFrame([("wim_starrel", "wimmer_starrel")], "variant string, canonical string")
    pm = {r.element: r.player_uid for r in identity.player_identity(roster, overrides, aliases).collect()}
    assert pm[1] == "abo_dervan__def" and pm[2] == "abo_dervan__mid" and pm[3] == "abo_dervan__def"
    assert pm[4] == "ula_tem__fwd__spurs" and pm[5] == "ula_tem__fwd__manutd"
    assert pm[6] == "solo_override" and pm[7] == "wimmer_starrel"
    assert identity.identity_violations(identity.player_identity(roster, overrides, aliases)).count() == 0


def _lev(a: str, b: str) -> int:
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]


def test_fuzzy_pairs_equal_brute_force(spark):
    rnd = random.Random(7)
    blocks = ["smith", "jones", "li"]
    uids = set()
    while len(uids) < 120:
        first = "".join(rnd.choice("aeiounrstl") for _ in range(rnd.randint(0, 8)))
        uids.add(f"{first}_{rnd.choice(blocks)}" if first else rnd.choice(blocks))
    uids = sorted(uids)
    # Two seasons for a few uids: those are not candidates.
    rows = [("2020-21", i, u) for i, u in enumerate(uids)] + [("2021-22", 1000 + i, u) for i, u in enumerate(uids[:10])]
    pm = spark.createDataFrame(rows, "season string, element int, player_uid string")
    got = {(r.a, r.b): r.dist for r in identity.fuzzy_name_pairs(pm).collect()}
    singles = uids[10:]
    want = {}
    for a, b in itertools.combinations(sorted(singles), 2):
        if a.split("_")[-1] == b.split("_")[-1]:
            dd = _lev(a, b)
            if dd <= 4:
                want[(a, b)] = dd
    assert got == want
