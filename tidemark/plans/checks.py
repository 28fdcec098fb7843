"""Data-quality jobs over the raw tables: domains, keys, references, load deadlines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.functions.frames import union_all
from tidemark.operators import quality as q
from tidemark.plans.business import CURRENCIES, ORDER_STATUSES, SHIP_COUNTRIES
from tidemark.sources.raw import read_table

# Known operating systems of the device lookup (exact text).
OS_TYPES = ["Windows", "Mac OS X", "iOS", "Android", "Linux", "Chrome OS", "Other"]

KNOWN_VALUES = {
    "purchases": {"status": ORDER_STATUSES, "currency": CURRENCIES, "ship_country": SHIP_COUNTRIES},
    "devices": {"os_type": OS_TYPES},
}

NATURAL_KEYS = {
    "games": ["game_id"],
    "matches": ["match_id"],
    "maps": ["mapid"],
    "medals": ["medal_id"],
    "devices": ["device_id"],
    "game_details": ["game_id", "team_id", "player_id"],
    "purchases": ["order_id", "updated_at"],
    "match_details": ["match_id", "player_gamertag"],
}

# (child table, reference column, parent table, parent key)
REFERENCES = [
    ("web_events", "device_id", "devices", "device_id"),
    ("matches", "mapid", "maps", "mapid"),
    ("medals_matches_players", "medal_id", "medals", "medal_id"),
    ("game_details", "game_id", "games", "game_id"),
    ("match_details", "match_id", "matches", "match_id"),
    ("medals_matches_players", "match_id", "matches", "match_id"),
]

# Business day of the following month by which each monthly report is due.
REPORT_BUSINESS_DAY = {"profit": 5, "growth": 5, "engagement": 2}
DEADLINE_HOUR_UTC = 7


def unexpected_dimension_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dimension values outside their known sets, with row counts."""
    return union_all([q.unexpected_values(read_table(spark, source_dir, t), t, cols)
                      for t, cols in KNOWN_VALUES.items()])


def key_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """NULL and repeated natural keys per table, in place of enforced primary keys."""
    return union_all([q.key_report(read_table(spark, source_dir, t), t, keys)
                      for t, keys in NATURAL_KEYS.items()])


def orphan_references(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows whose foreign key matches no row of its lookup, per reference."""
    return union_all([q.orphan_report(read_table(spark, source_dir, c), c, ref,
                                      read_table(spark, source_dir, p), p, key)
                      for c, ref, p, key in REFERENCES])


def sla_breaches(spark: SparkSession, source_dir: str, holidays: list[str] = ()) -> DataFrame:
    """Monthly report loads missing or later than 07:00 UTC on their business day."""
    return q.sla_breaches(read_table(spark, source_dir, "report_loads"), REPORT_BUSINESS_DAY,
                          DEADLINE_HOUR_UTC, list(holidays))


# Reference SQL (DuckDB, raw tables as views).

UNEXPECTED_DIMENSION_VALUES_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS table_name, '{c}' AS column_name, {c}::VARCHAR AS value, count(*)::BIGINT AS rows
        FROM {t} WHERE {c} IS NULL OR {c} NOT IN ({", ".join(repr(v) for v in vals)}) GROUP BY {c}"""
    for t, cols in KNOWN_VALUES.items() for c, vals in cols.items())

KEY_VIOLATIONS_SQL = " UNION ALL ".join(f"""
SELECT '{t}' AS table_name, '{", ".join(k)}' AS key_columns,
       (SELECT count(*) FROM {t})::BIGINT AS rows,
       (SELECT count(*) FROM {t} WHERE {" OR ".join(c + " IS NULL" for c in k)})::BIGINT AS null_keys,
       (SELECT count(*) FROM (SELECT 1 FROM {t} WHERE {" AND ".join(c + " IS NOT NULL" for c in k)}
                              GROUP BY {", ".join(k)} HAVING count(*) > 1))::BIGINT AS duplicate_keys,
       ((SELECT count(*) FROM {t} WHERE {" AND ".join(c + " IS NOT NULL" for c in k)})
        - (SELECT count(*) FROM (SELECT DISTINCT {", ".join(k)} FROM {t}
                                 WHERE {" AND ".join(c + " IS NOT NULL" for c in k)})))::BIGINT AS excess_rows,
       ((SELECT count(*) FROM {t}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})))::BIGINT AS exact_repeats"""
    for t, k in NATURAL_KEYS.items())

ORPHAN_REFERENCES_SQL = " UNION ALL ".join(f"""
SELECT '{c}' AS child, '{p}' AS parent, count(*)::BIGINT AS rows,
       count(*) FILTER (WHERE c.{r} IS NULL)::BIGINT AS null_refs,
       count(*) FILTER (WHERE c.{r} IS NOT NULL AND c.{r} NOT IN (SELECT {k} FROM {p} WHERE {k} IS NOT NULL))::BIGINT
         AS orphans,
       count(DISTINCT c.{r}) FILTER (WHERE c.{r} NOT IN (SELECT {k} FROM {p} WHERE {k} IS NOT NULL))::BIGINT
         AS orphan_values
FROM {c} c""" for c, r, p, k in REFERENCES)
