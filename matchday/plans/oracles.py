"""DuckDB SQL stating what several reports return, used to test them.

Each constant is one query over the input tables registered as views under
their own names (``gw_archive``, ``cup_matches``, ``club_map``,
``snapshot_payloads``).  The SQL is written independently of the Spark
code: it shares only the declared column lists and constants, and computes
each measure the direct way (for example league-only rest as a lag over
league dates alone).
"""

from __future__ import annotations

from matchday.operators.calendars import CALENDAR_SEASONS, CUP_COMPETITIONS
from matchday.operators.cleaning import (
    BOOL_COLUMNS, DOUBLE_COLUMNS, INT_COLUMNS, STRING_COLUMNS, TIMESTAMP_COLUMNS, source_column,
)

_WS = "' ' || chr(9) || chr(10) || chr(13)"
_NUM = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"


def _clean(col: str) -> str:
    c = f'"{col}"'
    return f"CASE WHEN trim({c}, {_WS}) IN ('', 'NA') THEN NULL ELSE trim({c}, {_WS}) END"


def _typed_cte() -> str:
    srcs = [source_column(c) for c in STRING_COLUMNS + INT_COLUMNS + DOUBLE_COLUMNS + BOOL_COLUMNS + TIMESTAMP_COLUMNS]
    cleaned = ",\n    ".join(f'{_clean(s)} AS "{s}"' for s in dict.fromkeys(srcs))
    typed = [f'"{c}"' for c in STRING_COLUMNS]
    for c in INT_COLUMNS:
        s = f'"{source_column(c)}"'
        typed.append(f"CASE WHEN regexp_full_match({s}, '{_NUM}') THEN try_cast(trunc(CAST({s} AS DOUBLE)) AS INTEGER) END AS {c}")
    for c in DOUBLE_COLUMNS:
        typed.append(f"CASE WHEN regexp_full_match(\"{c}\", '{_NUM}') THEN CAST(\"{c}\" AS DOUBLE) END AS \"{c}\"")
    typed.append(
        "(CASE WHEN regexp_full_match(value, '" + _NUM + "') THEN try_cast(trunc(CAST(value AS DOUBLE)) AS INTEGER) END) / 10.0 AS price"
    )
    typed.append("CASE lower(was_home) WHEN 'true' THEN true WHEN 'false' THEN false END AS was_home")
    typed.append(
        "CASE WHEN regexp_full_match(kickoff_time, '\\d{4}-\\d{2}-\\d{2}T\\d{2}:\\d{2}:\\d{2}Z') "
        "THEN try_strptime(kickoff_time, '%Y-%m-%dT%H:%M:%SZ') "
        "WHEN regexp_full_match(kickoff_time, '\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}') "
        "THEN try_strptime(kickoff_time, '%Y-%m-%d %H:%M:%S') END AS kickoff_time"
    )
    typed_sql = ",\n    ".join(typed)
    return f"""cleaned AS (
  SELECT {cleaned}
  FROM gw_archive
),
labelled AS (
  SELECT * REPLACE (CASE WHEN position = 'GKP' THEN 'GK' ELSE position END AS position) FROM cleaned
),
typed AS (
  SELECT {typed_sql}
  FROM labelled
  WHERE position IS NULL OR position IN ('GK', 'DEF', 'MID', 'FWD')
)"""


TYPED_CTE = _typed_cte()

PANEL_CTE = TYPED_CTE + """,
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY season, element, fixture
    ORDER BY kickoff_time DESC NULLS LAST, minutes DESC NULLS LAST, gw DESC NULLS LAST) AS _rn
  FROM typed
),
kept AS (SELECT * EXCLUDE (_rn) FROM ranked WHERE _rn = 1),
panel AS (
  SELECT *,
    CAST(row_number() OVER w AS INTEGER) AS match_index,
    (epoch_us(kickoff_time) - epoch_us(lag(kickoff_time) OVER w)) / 86400000000.0 AS days_since_prev,
    coalesce((epoch_us(kickoff_time) - epoch_us(lag(kickoff_time) OVER w)) / 86400000000.0 > 30, false) AS is_restart
  FROM kept
  WINDOW w AS (PARTITION BY season, element ORDER BY kickoff_time ASC NULLS LAST, fixture ASC NULLS LAST)
)"""

_SEASONS = ", ".join(f"'{s}'" for s in CALENDAR_SEASONS)
_CUPS = ", ".join(f"'{c}'" for c in CUP_COMPETITIONS)

CALENDAR_CTE = PANEL_CTE + f""",
league AS (
  SELECT DISTINCT season, team, CAST(kickoff_time AS DATE) AS date, 'PL' AS competition
  FROM panel WHERE season IN ({_SEASONS}) AND team IS NOT NULL AND kickoff_time IS NOT NULL
),
cup_sides AS (
  SELECT Competition_Name, Season_End_Year, Date, Home AS raw FROM cup_matches
  UNION ALL
  SELECT Competition_Name, Season_End_Year, Date, Away AS raw FROM cup_matches
),
cup_named AS (
  SELECT CAST(Season_End_Year - 1 AS VARCHAR) || '-' || lpad(CAST((Season_End_Year) % 100 AS VARCHAR), 2, '0') AS season,
    CAST(Date AS DATE) AS date, Competition_Name AS competition,
    trim(CASE WHEN regexp_matches(raw, '^[a-z]{{2,3}}\\s') THEN regexp_replace(raw, '^[a-z]{{2,3}}\\s+', '')
              WHEN regexp_matches(raw, '\\s[a-z]{{2,3}}$') THEN regexp_replace(raw, '\\s+[a-z]{{2,3}}$', '')
              ELSE raw END) AS club
  FROM cup_sides
  WHERE Competition_Name IN ({_CUPS}) AND Date IS NOT NULL AND raw IS NOT NULL
),
cup_mapped AS (
  SELECT c.season, coalesce(m.team, c.club) AS team, c.date, c.competition
  FROM cup_named c LEFT JOIN club_map m ON m.fbref = c.club
  WHERE c.season IN ({_SEASONS})
),
calendar AS (
  SELECT season, team, date, competition FROM league
  UNION
  SELECT season, team, date, competition FROM cup_mapped
  WHERE (season, team) IN (SELECT season, team FROM league)
),
all_dates AS (
  SELECT season, team, date, date - lag(date) OVER (PARTITION BY season, team ORDER BY date) AS true_rest
  FROM (SELECT DISTINCT season, team, date FROM calendar)
),
pl_dates AS (
  SELECT season, team, date, date - lag(date) OVER (PARTITION BY season, team ORDER BY date) AS club_rest_pl
  FROM (SELECT DISTINCT season, team, date FROM calendar WHERE competition = 'PL')
),
rest AS (
  SELECT p.season, p.team, p.date, CAST(a.true_rest AS INTEGER) AS true_rest, CAST(p.club_rest_pl AS INTEGER) AS club_rest_pl,
    coalesce(a.true_rest < p.club_rest_pl - 0.5, false) AS hidden_fixture,
    coalesce(a.true_rest < 4, false) AS short_rest_true,
    CAST(p.club_rest_pl - a.true_rest AS INTEGER) AS rest_overstatement
  FROM pl_dates p JOIN all_dates a USING (season, team, date)
),
rest_panel AS (
  SELECT p.*, r.true_rest, r.club_rest_pl, r.hidden_fixture, r.short_rest_true, r.rest_overstatement
  FROM panel p LEFT JOIN rest r
    ON r.season = p.season AND r.team = p.team AND r.date = CAST(p.kickoff_time AS DATE)
  WHERE p.season IN ({_SEASONS})
)"""

_BUCKET = """CASE WHEN {x} IS NULL OR {x} <= 0 THEN NULL WHEN {x} <= 3 THEN '<=3' WHEN {x} = 4 THEN '4'
  WHEN {x} = 5 THEN '5' WHEN {x} <= 7 THEN '6-7' ELSE '8+' END"""

INGEST_SUMMARY_SQL = f"""
WITH p AS (
  SELECT season, CASE WHEN trim(position, {_WS}) IN ('', 'NA') THEN NULL ELSE trim(position, {_WS}) END AS pos
  FROM gw_archive
)
SELECT season, count(*) AS rows_raw,
  count(*) FILTER (WHERE pos IS NULL OR pos IN ('GK', 'GKP', 'DEF', 'MID', 'FWD')) AS rows_clean,
  count(*) FILTER (WHERE pos = 'AM') AS am_removed
FROM p GROUP BY ROLLUP (season)
"""

INVALID_POSITIONS_SQL = f"""
WITH p AS (
  SELECT season, CASE WHEN trim(position, {_WS}) IN ('', 'NA') THEN NULL ELSE trim(position, {_WS}) END AS position
  FROM gw_archive
)
SELECT season, position, count(*) AS n FROM p
WHERE position IS NULL OR position NOT IN ('GK', 'DEF', 'MID', 'FWD')
GROUP BY season, position
"""

SEASON_PROFILE_SQL = f"""
WITH {TYPED_CTE}
SELECT season, count(*) AS rows,
  count(DISTINCT element) + max(CASE WHEN element IS NULL THEN 1 ELSE 0 END) AS players,
  count(DISTINCT gw) + max(CASE WHEN gw IS NULL THEN 1 ELSE 0 END) AS n_gw,
  max(gw) AS max_gw,
  count(*) FILTER (WHERE minutes = 0) / count(minutes)::DOUBLE AS zero_min_share,
  coalesce(sum(minutes), 0) AS total_minutes,
  max(minutes) AS max_minutes,
  count(*) FILTER (WHERE kickoff_time IS NULL) AS null_kickoffs,
  coalesce(max(gw) = CASE WHEN season = '2019-20' THEN 47 ELSE 38 END, false) AS gw_ok
FROM typed GROUP BY season
"""

MISSING_GAMEWEEKS_SQL = f"""
WITH {TYPED_CTE},
expected AS (
  SELECT s.season, g.gw FROM (SELECT DISTINCT season FROM typed) s,
    range(1, 48) g(gw)
  WHERE g.gw <= CASE WHEN s.season = '2019-20' THEN 47 ELSE 38 END
)
SELECT e.season, CAST(e.gw AS INTEGER) AS gw FROM expected e
WHERE NOT EXISTS (SELECT 1 FROM typed t WHERE t.season = e.season AND t.gw = e.gw)
"""

DUPLICATE_PLAYER_FIXTURES_SQL = f"""
WITH {TYPED_CTE}
SELECT season, element, fixture, count(*) AS n FROM typed
WHERE season IS NOT NULL AND element IS NOT NULL AND fixture IS NOT NULL
GROUP BY ALL HAVING count(*) > 1
"""

FIXTURE_PANEL_KEYS_SQL = f"""
WITH {PANEL_CTE}
SELECT season, element, fixture, minutes, gw, kickoff_time, match_index, days_since_prev, is_restart FROM panel
"""

MULTI_FIXTURE_GAMEWEEKS_SQL = f"""
WITH {PANEL_CTE},
pg AS (SELECT season, element, gw, count(*) AS n FROM panel GROUP BY ALL HAVING count(*) >= 2)
SELECT season, count(*) AS player_gws, count(DISTINCT gw) AS gws_affected, max(n) AS max_fixtures
FROM pg GROUP BY season
"""

DOUBLE_GAMEWEEKS_SQL = f"""
WITH {PANEL_CTE},
club AS (
  SELECT season, gw, team, count(DISTINCT fixture) AS fx FROM panel WHERE team IS NOT NULL GROUP BY ALL
),
dbl AS (
  SELECT season, gw, count(*) FILTER (WHERE fx >= 2) AS clubs_doubled, max(fx) AS fixtures_in_gw
  FROM club GROUP BY ALL HAVING count(*) FILTER (WHERE fx >= 2) > 0
),
players AS (
  SELECT season, gw, count(*) AS players_affected FROM (
    SELECT season, gw, element FROM panel GROUP BY ALL HAVING count(*) >= 2
  ) GROUP BY ALL
)
SELECT d.season, d.gw, d.clubs_doubled, d.fixtures_in_gw, coalesce(p.players_affected, 0) AS players_affected
FROM dbl d LEFT JOIN players p ON p.season = d.season AND p.gw IS NOT DISTINCT FROM d.gw
"""

BLANK_GAMEWEEKS_SQL = f"""
WITH {PANEL_CTE}
SELECT season, gw, count(DISTINCT team) AS clubs FROM panel GROUP BY ALL HAVING count(DISTINCT team) < 20
"""

MASS_RESTARTS_SQL = f"""
WITH {PANEL_CTE}
SELECT season, gw, count(*) FILTER (WHERE is_restart) AS restarts FROM panel GROUP BY ALL
HAVING count(*) FILTER (WHERE is_restart) > 50
"""

GAMEWEEK_ROLLUP_SQL = f"""
WITH {PANEL_CTE}
SELECT season, element, gw, count(*) AS n_fixtures,
  coalesce(sum(minutes), 0) AS minutes, coalesce(sum(goals_scored), 0) AS goals_scored,
  coalesce(sum(assists), 0) AS assists, coalesce(sum(clean_sheets), 0) AS clean_sheets,
  coalesce(sum(goals_conceded), 0) AS goals_conceded, coalesce(sum(own_goals), 0) AS own_goals,
  coalesce(sum(penalties_saved), 0) AS penalties_saved, coalesce(sum(penalties_missed), 0) AS penalties_missed,
  coalesce(sum(yellow_cards), 0) AS yellow_cards, coalesce(sum(red_cards), 0) AS red_cards,
  coalesce(sum(saves), 0) AS saves, coalesce(sum(bonus), 0) AS bonus, coalesce(sum(bps), 0) AS bps,
  coalesce(sum(total_points), 0) AS total_points, coalesce(sum(starts), 0) AS starts,
  arg_min(value, (kickoff_time IS NULL, kickoff_time, fixture IS NULL, fixture)) AS value,
  arg_min(selected, (kickoff_time IS NULL, kickoff_time, fixture IS NULL, fixture)) AS selected,
  arg_min(transfers_balance, (kickoff_time IS NULL, kickoff_time, fixture IS NULL, fixture)) AS transfers_balance,
  arg_min(team, (kickoff_time IS NULL, kickoff_time, fixture IS NULL, fixture)) AS team,
  arg_min(position, (kickoff_time IS NULL, kickoff_time, fixture IS NULL, fixture)) AS position,
  arg_min("xP", (kickoff_time IS NULL, kickoff_time, fixture IS NULL, fixture)) AS "xP",
  min(kickoff_time) AS first_kickoff, max(kickoff_time) AS last_kickoff
FROM panel GROUP BY season, element, gw
"""

TARGET_DISTRIBUTION_SQL = f"""
WITH {PANEL_CTE}
SELECT season,
  count(*) FILTER (WHERE minutes = 0) AS unused,
  count(*) FILTER (WHERE minutes BETWEEN 1 AND 59) AS cameo,
  count(*) FILTER (WHERE minutes >= 60) AS start,
  100.0 * count(*) FILTER (WHERE minutes >= 60) / count(minutes) AS start_pct
FROM panel WHERE minutes IS NOT NULL GROUP BY season
"""

_RELIABILITY_CTE = PANEL_CTE + """,
gw_flags AS (
  SELECT season, gw, count(*) FILTER (WHERE starts = 0 AND minutes >= 60) AS broken,
    count(*) FILTER (WHERE starts = 0 AND minutes >= 60) < 20 AS ok
  FROM panel WHERE starts IS NOT NULL GROUP BY season, gw
)"""

LABEL_RELIABILITY_SQL = f"""
WITH {_RELIABILITY_CTE}
SELECT season, count(*) AS gws, count(*) FILTER (WHERE NOT ok) AS broken_gws, max(broken) AS worst
FROM gw_flags GROUP BY season
"""

LABEL_AGREEMENT_SQL = f"""
WITH {_RELIABILITY_CTE},
t AS (
  SELECT p.season, CASE WHEN coalesce(f.ok, false) THEN p.starts = 1 END AS started_api, p.minutes >= 60 AS started_60
  FROM panel p LEFT JOIN gw_flags f ON f.season = p.season AND f.gw = p.gw
)
SELECT season, count(*) AS rows, 100.0 * avg(CASE WHEN started_api = started_60 THEN 1 ELSE 0 END) AS agree_pct,
  count(*) FILTER (WHERE started_api AND NOT started_60) AS api_only,
  count(*) FILTER (WHERE NOT started_api AND started_60) AS sixty_only
FROM t WHERE started_api IS NOT NULL AND started_60 IS NOT NULL GROUP BY season
"""

FORECAST_BY_OUTCOME_SQL = f"""
WITH {PANEL_CTE}
SELECT minutes > 0 AS played, count(*) AS rows, avg("xP") AS mean_xp,
  100.0 * avg(CASE WHEN "xP" = 0 THEN 1 ELSE 0 END) AS pct_zero,
  100.0 * avg(CASE WHEN "xP" > 4 THEN 1 ELSE 0 END) AS pct_above_4
FROM panel WHERE season >= '2022-23' AND "xP" IS NOT NULL AND minutes IS NOT NULL GROUP BY ALL
"""

CUP_CLUB_NAMES_SQL = """
WITH sides AS (
  SELECT DISTINCT Competition_Name, raw_name FROM (
    SELECT Competition_Name, Home AS raw_name FROM cup_matches UNION ALL SELECT Competition_Name, Away FROM cup_matches
  ) WHERE raw_name IS NOT NULL
),
tagged AS (
  SELECT *, CASE WHEN regexp_matches(raw_name, '^[a-z]{2,3}\\s') THEN regexp_extract(raw_name, '^([a-z]{2,3})\\s', 1)
                 WHEN regexp_matches(raw_name, '\\s[a-z]{2,3}$') THEN regexp_extract(raw_name, '\\s([a-z]{2,3})$', 1) END AS tag
  FROM sides
)
SELECT Competition_Name, raw_name, tag,
  trim(CASE WHEN regexp_matches(raw_name, '^[a-z]{2,3}\\s') THEN regexp_replace(raw_name, '^[a-z]{2,3}\\s+', '')
            WHEN regexp_matches(raw_name, '\\s[a-z]{2,3}$') THEN regexp_replace(raw_name, '\\s+[a-z]{2,3}$', '')
            ELSE raw_name END) AS club,
  coalesce(tag = 'eng', false) OR (tag IS NULL AND Competition_Name IN ('National Cup', 'League Cup')) AS is_english
FROM tagged
"""

CLUB_CALENDAR_BUILD_SQL = f"WITH {CALENDAR_CTE}\nSELECT season, team, date, competition FROM calendar"

CLUB_REST_BUILD_SQL = f"WITH {CALENDAR_CTE}\nSELECT * FROM rest"

CALENDAR_LOAD_SQL = f"""
WITH {CALENDAR_CTE},
per AS (SELECT season, team, count(*) AS n FROM calendar GROUP BY ALL)
SELECT season, min(n) AS min_matches, avg(n) AS mean_matches, max(n) AS max_matches,
  arg_min(team, (-n, team)) AS busiest
FROM per GROUP BY season
"""

REST_BLIND_SPOT_SQL = f"""
WITH {CALENDAR_CTE}
SELECT season, count(*) AS matches, count(*) FILTER (WHERE hidden_fixture) AS hidden,
  100.0 * count(*) FILTER (WHERE hidden_fixture) / count(*) AS hidden_pct,
  avg(club_rest_pl) AS mean_club_rest_pl, avg(true_rest) AS mean_true_rest, avg(rest_overstatement) AS mean_overstatement
FROM rest WHERE true_rest IS NOT NULL AND club_rest_pl IS NOT NULL AND club_rest_pl <= 30
GROUP BY ROLLUP (season)
"""

REST_CROSSTAB_SQL = f"""
WITH {CALENDAR_CTE},
b AS (
  SELECT {_BUCKET.format(x='club_rest_pl')} AS pl_bucket, {_BUCKET.format(x='true_rest')} AS tb
  FROM rest WHERE true_rest IS NOT NULL AND club_rest_pl IS NOT NULL AND club_rest_pl <= 30
)
SELECT pl_bucket,
  nullif(count(*) FILTER (WHERE tb = '<=3'), 0) AS n_le3, nullif(count(*) FILTER (WHERE tb = '4'), 0) AS n_4,
  nullif(count(*) FILTER (WHERE tb = '5'), 0) AS n_5, nullif(count(*) FILTER (WHERE tb = '6-7'), 0) AS n_6_7,
  nullif(count(*) FILTER (WHERE tb = '8+'), 0) AS n_8plus
FROM b GROUP BY pl_bucket
"""

MOST_AFFECTED_CLUBS_SQL = f"""
WITH {CALENDAR_CTE}
SELECT team, count(*) AS matches, count(*) FILTER (WHERE hidden_fixture) AS hidden,
  100.0 * count(*) FILTER (WHERE hidden_fixture) / count(*) AS hidden_pct
FROM rest WHERE season = '2022-23' AND true_rest IS NOT NULL AND club_rest_pl IS NOT NULL
GROUP BY team ORDER BY hidden_pct DESC, team ASC LIMIT 20
"""

UNMATCHED_CLUB_SEASONS_SQL = f"""
WITH {CALENDAR_CTE}
SELECT DISTINCT season, team FROM league
WHERE (season, team) NOT IN (SELECT season, team FROM cup_mapped WHERE team IS NOT NULL)
"""

GAP_DISAGREEMENT_SQL = f"""
WITH {CALENDAR_CTE}
SELECT count(*) AS rows, count(*) FILTER (WHERE abs(days_since_prev - true_rest) > 0.5) AS disagree,
  100.0 * count(*) FILTER (WHERE abs(days_since_prev - true_rest) > 0.5) / count(*) AS disagree_pct
FROM rest_panel WHERE days_since_prev IS NOT NULL AND true_rest IS NOT NULL
"""

CONGESTION_EXPOSURE_SQL = f"""
WITH {CALENDAR_CTE}
SELECT season, count(*) AS rows, 100.0 * avg(CASE WHEN short_rest_true THEN 1 ELSE 0 END) AS short_pct,
  100.0 * avg(CASE WHEN hidden_fixture THEN 1 ELSE 0 END) AS hidden_pct, avg(rest_overstatement) AS mean_overstatement
FROM rest_panel WHERE true_rest IS NOT NULL GROUP BY season
"""

PANEL_WITH_REST_SQL = f"""
WITH {CALENDAR_CTE}
SELECT p.season, p.element, p.fixture, r.true_rest, r.club_rest_pl, r.hidden_fixture, r.short_rest_true,
  r.rest_overstatement, p.season IN ({_SEASONS}) AS calendar_complete
FROM panel p LEFT JOIN rest r ON r.season = p.season AND r.team = p.team AND r.date = CAST(p.kickoff_time AS DATE)
"""

_LOG_CTE = """first_landing AS (
  SELECT file_name, min(landed_at) AS landed_at FROM snapshot_payloads GROUP BY file_name
),
captures AS (
  SELECT DISTINCT p.snapshot_time, p.events, p.teams, p.elements FROM snapshot_payloads p
  JOIN first_landing f ON f.file_name = p.file_name AND f.landed_at = p.landed_at
),
ctx AS (
  SELECT *,
    list_filter(events, lambda e: coalesce(e.is_current, false))[1].id AS current_gw,
    list_filter(events, lambda e: coalesce(e.is_next, false))[1].id AS next_gw,
    CAST(try_strptime(list_filter(events, lambda e: coalesce(e.is_next, false))[1].deadline_time, '%Y-%m-%dT%H:%M:%SZ') AS TIMESTAMPTZ) AS next_deadline
  FROM captures
),
log AS (
  SELECT DISTINCT e.id AS element, e.status, e.chance_of_playing_next_round, e.news, e.team AS team_id, snapshot_time, next_gw,
    CASE WHEN month(timezone('UTC', snapshot_time)) >= 7
      THEN CAST(year(timezone('UTC', snapshot_time)) AS VARCHAR) || '-' || lpad(CAST((year(timezone('UTC', snapshot_time)) + 1) % 100 AS VARCHAR), 2, '0')
      ELSE CAST(year(timezone('UTC', snapshot_time)) - 1 AS VARCHAR) || '-' || lpad(CAST(year(timezone('UTC', snapshot_time)) % 100 AS VARCHAR), 2, '0') END AS season,
    round_even((epoch_us(next_deadline) - epoch_us(snapshot_time)) / 3600000000.0, 2) AS hours_to_deadline
  FROM ctx, unnest(elements) AS u(e)
)"""

SNAPSHOT_HEALTH_SQL = f"""
WITH {_LOG_CTE}
SELECT snapshot_time, count(*) AS players,
  count(*) FILTER (WHERE status IS NULL OR status <> 'a') AS flagged,
  count(*) FILTER (WHERE chance_of_playing_next_round < 100) AS doubtful,
  count(*) FILTER (WHERE news IS NOT NULL AND news <> '') AS with_news
FROM log GROUP BY snapshot_time
"""

LAST_CAPTURE_BEFORE_DEADLINE_SQL = f"""
WITH {_LOG_CTE},
r AS (
  SELECT *, row_number() OVER (PARTITION BY season, next_gw, element ORDER BY hours_to_deadline ASC, snapshot_time DESC) AS rn
  FROM log WHERE hours_to_deadline > 0
)
SELECT season, next_gw, element, snapshot_time, hours_to_deadline, status, chance_of_playing_next_round, news
FROM r WHERE rn = 1
"""

AVAILABILITY_CHANGE_SQL = f"""
WITH {_LOG_CTE},
c AS (SELECT season, snapshot_time, element, next_gw, CAST(coalesce(chance_of_playing_next_round, 100) AS INTEGER) AS chance FROM log),
w AS (
  SELECT *, lag(chance) OVER (PARTITION BY season, element ORDER BY snapshot_time) AS prev_chance,
    first_value(chance) OVER (PARTITION BY season, element, next_gw ORDER BY snapshot_time
      RANGE BETWEEN INTERVAL 24 HOURS PRECEDING AND CURRENT ROW) AS first24,
    count(*) OVER (PARTITION BY season, element, next_gw ORDER BY snapshot_time
      RANGE BETWEEN INTERVAL 24 HOURS PRECEDING AND CURRENT ROW) AS n24
  FROM c
)
SELECT snapshot_time, element, next_gw, chance, prev_chance, chance - prev_chance AS delta,
  CASE WHEN n24 > 1 THEN chance - first24 END AS delta_24h
FROM w
"""

AVAILABILITY_HISTORY_SQL = f"""
WITH {_LOG_CTE},
marked AS (
  SELECT *, lead(snapshot_time) OVER w AS next_time,
    row_number() OVER w - row_number() OVER (PARTITION BY season, element, status, chance_of_playing_next_round, news, team_id
      ORDER BY snapshot_time) AS island
  FROM log WINDOW w AS (PARTITION BY season, element ORDER BY snapshot_time)
)
SELECT season, element, min(snapshot_time) AS valid_from,
  CASE WHEN count(next_time) = count(*) THEN max(next_time) END AS valid_to, count(*) AS captures,
  status, chance_of_playing_next_round, news, team_id
FROM marked GROUP BY season, element, status, chance_of_playing_next_round, news, team_id, island
"""

CLUB_RECOVERY_SQL = f"""
WITH {PANEL_CTE},
named AS (
  SELECT season, fixture, was_home, opponent_team, count(*) AS n FROM panel
  WHERE opponent_team IS NOT NULL GROUP BY ALL
),
numbers AS (
  SELECT season, fixture, NOT was_home AS was_home, opponent_team AS club_id FROM named WHERE was_home IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY season, fixture, was_home ORDER BY n DESC, opponent_team) = 1
),
numbered AS (SELECT p.*, n.club_id, CAST(kickoff_time AS DATE) AS day FROM panel p LEFT JOIN numbers n USING (season, fixture, was_home)),
teams AS (
  SELECT season, club_id, team FROM numbered WHERE team IS NOT NULL AND club_id IS NOT NULL GROUP BY season, club_id, team
  QUALIFY row_number() OVER (PARTITION BY season, club_id ORDER BY count(*) DESC, team) = 1
),
days AS (SELECT DISTINCT season, club_id, day FROM numbered WHERE club_id IS NOT NULL AND day IS NOT NULL)
SELECT season, element, fixture, club_id, coalesce(r.team, t.team) AS club,
  CAST(day - (SELECT max(d.day) FROM days d WHERE d.season = r.season AND d.club_id = r.club_id AND d.day < r.day) AS INTEGER) AS league_rest
FROM numbered r LEFT JOIN teams t USING (season, club_id)
"""

# Report name -> SQL stating its result.
ORACLE_SQL = {
    "ingest_summary": INGEST_SUMMARY_SQL,
    "invalid_positions": INVALID_POSITIONS_SQL,
    "season_profile": SEASON_PROFILE_SQL,
    "missing_gameweeks": MISSING_GAMEWEEKS_SQL,
    "duplicate_player_fixtures": DUPLICATE_PLAYER_FIXTURES_SQL,
    "multi_fixture_gameweeks": MULTI_FIXTURE_GAMEWEEKS_SQL,
    "double_gameweeks": DOUBLE_GAMEWEEKS_SQL,
    "blank_gameweeks": BLANK_GAMEWEEKS_SQL,
    "mass_restarts": MASS_RESTARTS_SQL,
    "gameweek_rollup": GAMEWEEK_ROLLUP_SQL,
    "target_distribution": TARGET_DISTRIBUTION_SQL,
    "label_reliability": LABEL_RELIABILITY_SQL,
    "label_agreement": LABEL_AGREEMENT_SQL,
    "forecast_by_outcome": FORECAST_BY_OUTCOME_SQL,
    "cup_club_names": CUP_CLUB_NAMES_SQL,
    "club_calendar_build": CLUB_CALENDAR_BUILD_SQL,
    "club_rest_build": CLUB_REST_BUILD_SQL,
    "calendar_load": CALENDAR_LOAD_SQL,
    "rest_blind_spot": REST_BLIND_SPOT_SQL,
    "rest_crosstab": REST_CROSSTAB_SQL,
    "most_affected_clubs": MOST_AFFECTED_CLUBS_SQL,
    "unmatched_club_seasons": UNMATCHED_CLUB_SEASONS_SQL,
    "gap_disagreement": GAP_DISAGREEMENT_SQL,
    "congestion_exposure": CONGESTION_EXPOSURE_SQL,
    "panel_with_rest": PANEL_WITH_REST_SQL,
    "snapshot_health": SNAPSHOT_HEALTH_SQL,
    "last_capture_before_deadline": LAST_CAPTURE_BEFORE_DEADLINE_SQL,
    "availability_change": AVAILABILITY_CHANGE_SQL,
    "availability_history": AVAILABILITY_HISTORY_SQL,
    "club_recovery": CLUB_RECOVERY_SQL,
}
