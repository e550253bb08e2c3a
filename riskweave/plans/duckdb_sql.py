"""The same queries written as DuckDB SQL, used to cross-check the Spark jobs.

Each constant is one standalone statement over views named like the tables
(``incidents``, ``country_codes``, ``view_requests``).  The SQL states the
semantics directly (a distinct over all 45 cleaned columns, explicit
regular-expression parsers) so it is an independent check of the Spark plans.
DuckDB differs from Spark in a few details the SQL bridges: its ``round`` is
not half-up on the decimal form, so scores are rounded via DECIMAL; its
``TRY_CAST`` accepts '3.0', so every parse is guarded by a full-match pattern;
and sums are cast back to BIGINT.
"""

from __future__ import annotations

from riskweave.schema import (
    LENIENT_INT_COLUMNS,
    RAW_INCIDENT_COLUMNS,
    RAW_TIMESTAMP_COLUMNS,
    ZERO_FILL_COLUMNS,
)


def _ws(expr: str) -> str:
    return f"regexp_replace({expr}, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')"


def _lenient(expr: str) -> str:
    s = _ws(expr)
    return f"(CASE WHEN regexp_full_match({s}, '[+-]?[0-9]+') THEN TRY_CAST({s} AS INTEGER) END)"


def _digits(expr: str) -> str:
    s = _ws(expr)
    return (f"(CASE WHEN regexp_full_match({s}, '[0-9]+') "
            f"THEN coalesce(TRY_CAST({s} AS INTEGER), 0) ELSE 0 END)")


def _label(expr: str) -> str:
    s = _ws(expr)
    return f"(CASE WHEN {s} IS NULL OR {s} = '' THEN 'Unknown' ELSE {s} END)"


def _cleaned_select() -> str:
    parts = []
    for c in RAW_INCIDENT_COLUMNS:
        if c in RAW_TIMESTAMP_COLUMNS:
            parts.append(c)
            continue
        t = f"trim({c}, ' ')"
        if c in LENIENT_INT_COLUMNS:
            v = _lenient(t)
            if c in ZERO_FILL_COLUMNS:
                v = f"coalesce({v}, 0)"
            parts.append(f"{v} AS {c}")
        else:
            parts.append(f"{t} AS {c}")
    return ",\n    ".join(parts)


# Trimmed, parsed and filled rows; repeats still present.
CLEANED_ROWS = f"SELECT\n    {_cleaned_select()}\nFROM incidents"

_CANONICAL = f"""
    {_label('country_txt')} AS country,
    {_digits('iyear')} AS year,
    (CASE WHEN nkill >= 0 THEN nkill ELSE 0 END) AS nkill,
    (CASE WHEN nwound >= 0 THEN nwound ELSE 0 END) AS nwound,
    {_digits('success')} AS success,
    {_digits('suicide')} AS suicide,
    {_label('attacktype1_txt')} AS attackType,
    {_label('targtype1_txt')} AS targetType,
    {_label('weaptype1_txt')} AS weaponType,
    {_label('region_txt')} AS region,
    (CASE WHEN property = 1 THEN 1 ELSE 0 END) AS propertyDamage"""

# Canonical columns of the distinct cleaned rows that are valid.
VALID_INCIDENTS = f"""
WITH cleaned AS (SELECT DISTINCT * FROM ({CLEANED_ROWS}))
SELECT * FROM (SELECT {_CANONICAL} FROM cleaned)
WHERE country <> 'Unknown' AND year > 0
"""

COUNTRY_TOTALS = f"""
SELECT country,
       count(*)::BIGINT AS totalIncidents,
       coalesce(sum(nkill), 0)::BIGINT AS totalKilled,
       coalesce(sum(nwound), 0)::BIGINT AS totalWounded,
       coalesce(sum(success), 0)::BIGINT AS successfulAttacks,
       coalesce(sum(suicide), 0)::BIGINT AS suicideAttacks,
       coalesce(sum(propertyDamage), 0)::BIGINT AS propertyDamage
FROM ({VALID_INCIDENTS})
GROUP BY country
"""


def _round2(expr: str) -> str:
    return f"round(({expr})::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE"


def _index_from_totals(totals_sql: str, key: str = "country",
                       weights=(30.0, 40.0, 20.0, 10.0), thresholds=(75, 50, 25),
                       partition: str | None = None, order: bool = True) -> str:
    wn, wk, ww, ws = weights
    lo, mo, hi = thresholds
    over = f"OVER (PARTITION BY {partition})" if partition else "OVER ()"
    lead = f"{partition}, " if partition else ""
    tail = f"ORDER BY safetyIndex DESC, {key}" if order else ""
    return f"""
WITH t AS ({totals_sql}),
m AS (SELECT t.*,
             (CASE WHEN max(totalIncidents) {over} = 0 THEN 1 ELSE max(totalIncidents) {over} END)::DOUBLE AS mn,
             (CASE WHEN max(totalKilled) {over} = 0 THEN 1 ELSE max(totalKilled) {over} END)::DOUBLE AS mk,
             (CASE WHEN max(totalWounded) {over} = 0 THEN 1 ELSE max(totalWounded) {over} END)::DOUBLE AS mw,
             (CASE WHEN totalIncidents = 0 THEN 1 ELSE totalIncidents END)::DOUBLE AS ng
      FROM t),
s AS (SELECT m.*,
             {_round2(f"(1 - totalIncidents / mn) * {wn}::DOUBLE + (1 - totalKilled / mk) * {wk}::DOUBLE"
                      f" + (1 - totalWounded / mw) * {ww}::DOUBLE + (1 - successfulAttacks / ng) * {ws}::DOUBLE")} AS safetyIndex,
             {_round2("successfulAttacks / ng * 100.0::DOUBLE")} AS attackSuccessRate
      FROM m),
b AS (SELECT s.*, CASE WHEN safetyIndex > {lo} THEN 'Low' WHEN safetyIndex > {mo} THEN 'Moderate'
                      WHEN safetyIndex > {hi} THEN 'High' ELSE 'Critical' END AS riskLevel
      FROM s)
SELECT {lead}{key}, safetyIndex, riskLevel,
       CASE riskLevel WHEN 'Critical' THEN '#FF0000' WHEN 'High' THEN '#FFA500'
                      WHEN 'Moderate' THEN '#FFFF00' ELSE '#008000' END AS colorCode,
       totalIncidents, totalKilled, totalWounded,
       (totalKilled + totalWounded)::BIGINT AS casualties, attackSuccessRate,
       successfulAttacks, suicideAttacks, propertyDamage
FROM b
{tail}
"""


SAFETY_INDEX = _index_from_totals(COUNTRY_TOTALS)

REGION_SAFETY_INDEX = _index_from_totals(
    COUNTRY_TOTALS.replace("SELECT country,", "SELECT region,").replace("GROUP BY country", "GROUP BY region"),
    key="region")

# Success rates drawn to the overall rate by how far countries differ beyond chance.
STEADIED_TOTALS = f"""
WITH c AS (SELECT country, count(*)::BIGINT AS n, sum(least(success, 1))::DOUBLE / count(*) AS own
           FROM ({VALID_INCIDENTS}) GROUP BY country),
o AS (SELECT sum(n * own) / sum(n) AS rate, sum(n)::DOUBLE AS every, count(*) AS k, sum(n::DOUBLE * n) AS squares FROM c),
v AS (SELECT rate, (sum(n * (own - rate) ^ 2) / nullif(rate * (1 - rate), 0) - (k - 1))
                   / nullif(every - squares / every - (k - 1), 0) AS alike
      FROM c, o GROUP BY rate, every, k, squares),
a AS (SELECT rate, greatest(0, least(1, coalesce(alike, 0))) AS alike FROM v)
SELECT t.* REPLACE (n * (rate + (own - rate) * n * alike / (n * alike + 1 - alike)) AS successfulAttacks)
FROM ({COUNTRY_TOTALS}) t JOIN c USING (country), a
"""

STEADIED_SAFETY_INDEX = _index_from_totals(STEADIED_TOTALS)

COERCE_INTS = "SELECT eventid, " + ", ".join(
    f"{_lenient(c)} AS {c}" for c in LENIENT_INT_COLUMNS) + " FROM incidents"

PARSE_COUNTS = "SELECT eventid, " + ", ".join(
    f"(CASE WHEN regexp_full_match({c}, '[0-9]+\\n?') THEN coalesce(TRY_CAST(rtrim({c}, chr(10)) AS INTEGER), 0)"
    f" ELSE 0 END) AS {c}" for c in ("iyear", "nkill", "nwound", "success", "suicide")) + " FROM incidents"

_VIEW_ALL = f"({SAFETY_INDEX})"

RISK_LEVELS = f"SELECT DISTINCT riskLevel FROM {_VIEW_ALL} ORDER BY riskLevel"

RISK_DISTRIBUTION = f"""
SELECT riskLevel, count(*)::BIGINT AS countries,
       count(*) / sum(count(*)) OVER () * 100.0 AS share
FROM {_VIEW_ALL} GROUP BY riskLevel ORDER BY countries DESC, riskLevel
"""

SAFEST_COUNTRIES = f"""
SELECT country, safetyIndex, riskLevel FROM {_VIEW_ALL}
ORDER BY safetyIndex DESC, country LIMIT 15
"""

MOST_CASUALTIES = f"""
SELECT country, totalKilled, totalWounded, casualties FROM {_VIEW_ALL}
ORDER BY casualties DESC, country LIMIT 15
"""

COUNTRY_LIST = f"SELECT country FROM {_VIEW_ALL} ORDER BY country"

SUMMARY_TABLE = f"""
SELECT country, safetyIndex, riskLevel, totalIncidents, totalKilled, totalWounded,
       casualties, attackSuccessRate
FROM {_VIEW_ALL} ORDER BY safetyIndex DESC, country
"""

WITH_ISO_CODES = f"""
SELECT v.*, coalesce(c.iso_alpha, v.country) AS iso_alpha
FROM {_VIEW_ALL} v LEFT JOIN country_codes c ON c.country = v.country
"""

UNMAPPED_COUNTRIES = f"""
SELECT v.country FROM {_VIEW_ALL} v
WHERE NOT EXISTS (SELECT 1 FROM country_codes c WHERE c.country = v.country)
ORDER BY v.country
"""

MAP_DATASET = f"""
SELECT coalesce(c.iso_alpha, v.country) AS iso_alpha, v.country, v.safetyIndex, v.riskLevel,
       v.totalIncidents, v.totalKilled, v.totalWounded, v.casualties
FROM {_VIEW_ALL} v LEFT JOIN country_codes c ON c.country = v.country
"""

RISK_REPORT = f"""
WITH idx AS (SELECT v.*, c.country IS NOT NULL AS mapped
             FROM {_VIEW_ALL} v LEFT JOIN country_codes c ON c.country = v.country),
views(view, pos) AS (VALUES ('All', 0), ('Low', 1), ('Moderate', 2), ('High', 3), ('Critical', 4)),
tagged AS (SELECT 'All' AS view, * FROM idx UNION ALL SELECT riskLevel AS view, * FROM idx),
agg AS (SELECT view, count(*) AS countries, sum(totalIncidents) AS incidents,
               sum(casualties) AS casualties,
               arg_min(country, (-safetyIndex, country)) AS safestCountry,
               max(safetyIndex) AS safestIndex,
               sum(CASE WHEN mapped THEN 1 ELSE 0 END) AS mappedCountries
        FROM tagged GROUP BY view)
SELECT views.view, coalesce(countries, 0)::BIGINT AS countries,
       coalesce(incidents, 0)::BIGINT AS incidents, coalesce(casualties, 0)::BIGINT AS casualties,
       safestCountry, safestIndex, coalesce(mappedCountries, 0)::BIGINT AS mappedCountries
FROM views LEFT JOIN agg USING (view) ORDER BY pos
"""

COUNTRY_DETAIL = f"SELECT * FROM {_VIEW_ALL} ORDER BY country LIMIT 1"

NON_NULL_COUNTS = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count({c})::BIGINT AS nonNull, count(*)::BIGINT AS rows, "
    f"count({c}) = 0 AS empty FROM incidents" for c in RAW_INCIDENT_COLUMNS)

DEDUPLICATION_REPORT = f"""
WITH c AS ({CLEANED_ROWS}),
r AS (SELECT country_txt, count(*)::BIGINT AS rawRows FROM c GROUP BY country_txt),
d AS (SELECT country_txt, count(*)::BIGINT AS distinctRows FROM (SELECT DISTINCT * FROM c) GROUP BY country_txt)
SELECT r.country_txt, rawRows, distinctRows, (rawRows - distinctRows)::BIGINT AS removed
FROM r JOIN d ON r.country_txt IS NOT DISTINCT FROM d.country_txt
"""

_VALID = f"({VALID_INCIDENTS})"

YEARLY_COUNTRY_TOTALS = f"""
SELECT country, year, count(*)::BIGINT AS incidents, sum(nkill)::BIGINT AS killed,
       sum(nwound)::BIGINT AS wounded, sum(success)::BIGINT AS successful
FROM {_VALID} GROUP BY country, year
"""

ATTACK_TYPE_PROFILE = f"""
SELECT country, attackType, count(*)::BIGINT AS incidents, sum(nkill)::BIGINT AS killed,
       sum(nwound)::BIGINT AS wounded,
       count(*) / sum(count(*)) OVER (PARTITION BY country) * 100.0 AS share
FROM {_VALID} GROUP BY country, attackType
"""

WEAPON_TARGET_MATRIX = f"""
SELECT weaponType, targetType, count(*)::BIGINT AS incidents,
       sum(nkill + nwound)::BIGINT AS casualties,
       sum(success) / count(*) * 100.0 AS successRate
FROM {_VALID} GROUP BY weaponType, targetType
"""

_PATTERN_COLUMNS = ("attackType", "targetType", "weaponType", "region")

# Labels that occur together in at least one percent of the incidents, against independence.
ATTACK_PATTERNS = f"""
WITH v AS {_VALID},
o AS (SELECT count(*)::DOUBLE AS every FROM v),
p AS (SELECT {", ".join(_PATTERN_COLUMNS)}, count(*)::BIGINT AS incidents, sum(nkill + nwound)::BIGINT AS casualties
      FROM v GROUP BY CUBE ({", ".join(_PATTERN_COLUMNS)}))
SELECT {", ".join(f"p.{c}" for c in _PATTERN_COLUMNS)}, incidents, casualties, incidents / every * 100 AS share,
       incidents / every / ({" * ".join(f"coalesce({c}_n.n / every, 1)" for c in _PATTERN_COLUMNS)}) AS lift
FROM o, p {" ".join(f"LEFT JOIN (SELECT {c}, count(*) AS n FROM v GROUP BY {c}) {c}_n ON {c}_n.{c} = p.{c}" for c in _PATTERN_COLUMNS)}
WHERE incidents >= every / 100 AND {" + ".join(f"(p.{c} IS NOT NULL)::INT" for c in _PATTERN_COLUMNS)} > 1
      AND {" AND ".join(f"p.{c} IS DISTINCT FROM 'Unknown'" for c in _PATTERN_COLUMNS)}
"""

TOP_COUNTRIES_BY_YEAR = f"""
SELECT year, rank, country, casualties, incidents FROM (
  SELECT year, country, sum(nkill + nwound)::BIGINT AS casualties, count(*)::BIGINT AS incidents,
         row_number() OVER (PARTITION BY year ORDER BY sum(nkill + nwound) DESC, country)::INTEGER AS rank
  FROM {_VALID} GROUP BY year, country)
WHERE rank <= 5
"""

FEED_LATENCY_REPORT = """
SELECT CAST(timezone('UTC', received_at) AS DATE) AS day, count(*)::BIGINT AS rows,
       count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(reported_at) > 86400000000)::BIGINT AS lateRows,
       count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(reported_at) < 0)::BIGINT AS earlyRows,
       max(trunc((epoch_us(received_at) - epoch_us(reported_at)) / 1000000))::BIGINT AS maxLagSeconds
FROM incidents GROUP BY 1
"""



def _valid_with(extra: str) -> str:
    """Canonical columns plus ``extra`` expressions of the distinct cleaned valid rows."""
    return f"""
SELECT * FROM (
  SELECT {_CANONICAL}, {extra}
  FROM (SELECT DISTINCT * FROM ({CLEANED_ROWS})))
WHERE country <> 'Unknown' AND year > 0
"""


GROUP_ACTIVITY = f"""
SELECT groupName, count(*)::BIGINT AS incidents, count(DISTINCT country)::BIGINT AS countries,
       sum(nkill)::BIGINT AS killed, sum(nwound)::BIGINT AS wounded,
       min(year)::INTEGER AS firstYear, max(year)::INTEGER AS lastYear
FROM ({_valid_with(_label('gname') + ' AS groupName')})
GROUP BY groupName
"""

DEADLIEST_INCIDENTS = f"""
WITH v AS ({_valid_with('eventid')}),
best AS (
  SELECT *, row_number() OVER (PARTITION BY eventid
            ORDER BY nkill + nwound DESC, country DESC, year DESC, nkill DESC, nwound DESC) AS k
  FROM v)
SELECT eventid, country, year, nkill, nwound, (nkill + nwound)::BIGINT AS casualties
FROM best WHERE k = 1
ORDER BY casualties DESC, eventid
LIMIT 100
"""


def _coordinate(c: str, bound: int) -> str:
    t = _ws(c)
    return (f"(CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') "
            f"AND abs(TRY_CAST({t} AS DOUBLE)) <= {bound} THEN TRY_CAST({t} AS DOUBLE) END)")


INCIDENT_GEO_GRID = f"""
SELECT floor(lat)::INTEGER AS latCell, floor(lon)::INTEGER AS lonCell,
       count(*)::BIGINT AS incidents, sum(nkill + nwound)::BIGINT AS casualties
FROM ({_valid_with(_coordinate('latitude', 90) + ' AS lat, ' + _coordinate('longitude', 180) + ' AS lon')})
WHERE lat IS NOT NULL AND lon IS NOT NULL
GROUP BY 1, 2
"""

DUPLICATE_REPORT = """
WITH r AS (SELECT eventid, count(*)::BIGINT AS rows,
                  count(DISTINCT country_txt)::BIGINT AS countryTexts,
                  count(DISTINCT nkill)::BIGINT AS nkillValues,
                  min(received_at) AS firstReceived, max(received_at) AS lastReceived
           FROM incidents GROUP BY eventid HAVING count(*) > 1),
d AS (SELECT eventid, count(*)::BIGINT AS distinctRows FROM (SELECT DISTINCT * FROM incidents) GROUP BY eventid)
SELECT r.eventid, rows, distinctRows, countryTexts, nkillValues, firstReceived, lastReceived
FROM r JOIN d USING (eventid)
"""

UNPARSEABLE_VALUES = "SELECT column_name, raw_value, count(*)::BIGINT AS rows FROM (" + " UNION ALL ".join(
    [f"SELECT '{c}' AS column_name, {c} AS raw_value FROM incidents WHERE {c} IS NOT NULL AND {_lenient(c)} IS NULL"
     for c in LENIENT_INT_COLUMNS]
    + [f"SELECT '{c}' AS column_name, {c} AS raw_value FROM incidents WHERE {c} IS NOT NULL AND NOT "
       f"coalesce(regexp_full_match({_ws(c)}, '[0-9]+') AND TRY_CAST({_ws(c)} AS INTEGER) IS NOT NULL, false)"
       for c in ("iyear", "success", "suicide")]) + ") GROUP BY column_name, raw_value"

COUNTRY_TREND = f"""
WITH y AS (SELECT country, year, count(*) AS c FROM ({VALID_INCIDENTS}) GROUP BY country, year),
p AS (SELECT country, min(year) AS a, max(year) AS b FROM y GROUP BY country),
grid AS (SELECT p.country, unnest(generate_series(p.a, p.b)) AS year FROM p),
filled AS (SELECT g.country, g.year, coalesce(y.c, 0) AS c FROM grid g LEFT JOIN y USING (country, year))
SELECT country, min(year)::INTEGER AS firstYear, max(year)::INTEGER AS lastYear, sum(c)::BIGINT AS incidents,
       CASE WHEN min(year) = max(year) THEN NULL ELSE regr_slope(c, year) + 0.0 END AS slope
FROM filled GROUP BY country
"""

_TOTAL_SUMS = """count(*)::BIGINT AS totalIncidents,
       coalesce(sum(nkill), 0)::BIGINT AS totalKilled,
       coalesce(sum(nwound), 0)::BIGINT AS totalWounded,
       coalesce(sum(success), 0)::BIGINT AS successfulAttacks,
       coalesce(sum(suicide), 0)::BIGINT AS suicideAttacks,
       coalesce(sum(propertyDamage), 0)::BIGINT AS propertyDamage"""

INDEX_HISTORY = f"""
WITH v AS ({VALID_INCIDENTS}),
yrs AS (SELECT DISTINCT year AS asOfYear FROM v),
t AS (SELECT y.asOfYear, v.country, {_TOTAL_SUMS}
      FROM yrs y JOIN v ON v.year <= y.asOfYear GROUP BY y.asOfYear, v.country),
i AS ({_index_from_totals('SELECT * FROM t', partition='asOfYear', order=False)})
SELECT asOfYear, country, safetyIndex, riskLevel, totalIncidents, casualties FROM i
"""

PERIOD_COMPARISON = f"""
WITH v AS ({VALID_INCIDENTS}),
t AS (SELECT CASE WHEN year < 2000 THEN 'before' ELSE 'after' END AS period, country, {_TOTAL_SUMS}
      FROM v GROUP BY 1, 2),
i AS ({_index_from_totals('SELECT * FROM t', partition='period', order=False)}),
r AS (SELECT period, country, safetyIndex,
             rank() OVER (PARTITION BY period ORDER BY safetyIndex DESC)::INTEGER AS rk FROM i),
b AS (SELECT * FROM r WHERE period = 'before'),
a AS (SELECT * FROM r WHERE period = 'after')
SELECT coalesce(b.country, a.country) AS country, b.safetyIndex AS indexBefore, a.safetyIndex AS indexAfter,
       b.rk AS rankBefore, a.rk AS rankAfter, a.safetyIndex - b.safetyIndex AS change
FROM b FULL OUTER JOIN a ON a.country = b.country
"""

INDEX_CHANGE_SINCE = f"""
WITH cut AS (SELECT max(received_at) - INTERVAL 720 HOUR AS c FROM incidents),
v AS ({_valid_with('received_at < (SELECT c FROM cut) AS early')}),
t AS (SELECT 'after' AS scenario, country, {_TOTAL_SUMS} FROM v GROUP BY country
      UNION ALL
      SELECT 'before' AS scenario, country, {_TOTAL_SUMS} FROM v WHERE early GROUP BY country),
i AS ({_index_from_totals('SELECT * FROM t', partition='scenario', order=False)}),
b AS (SELECT * FROM i WHERE scenario = 'before'),
a AS (SELECT * FROM i WHERE scenario = 'after')
SELECT coalesce(b.country, a.country) AS country, b.safetyIndex AS indexBefore, a.safetyIndex AS indexAfter,
       b.riskLevel AS bandBefore, a.riskLevel AS bandAfter, b.riskLevel IS DISTINCT FROM a.riskLevel AS bandChanged
FROM b FULL OUTER JOIN a ON a.country = b.country
"""

APPROX_HEAVY_COUNTRIES = f"""
WITH v AS ({VALID_INCIDENTS})
SELECT country, count(*)::DOUBLE AS estimatedIncidents FROM v GROUP BY country
HAVING count(*) >= (SELECT count(*) FROM v) * 0.01
"""

_REQUESTS = f"""
SELECT request_id, {_ws('country')} AS key,
       CASE WHEN {_ws('risk_level')} IN ('All', 'Low', 'Moderate', 'High', 'Critical') THEN {_ws('risk_level')} END AS level,
       CASE WHEN {_ws('top_n')} = 'All' OR (regexp_full_match({_ws('top_n')}, '[0-9]+')
                 AND TRY_CAST({_ws('top_n')} AS BIGINT) BETWEEN 5 AND 50) THEN {_ws('top_n')} END AS n
FROM view_requests
"""

VIEW_REQUEST_DETAILS = f"""
WITH q AS ({_REQUESTS}), idx AS ({SAFETY_INDEX})
SELECT q.request_id, q.level, q.n, (q.level IS NOT NULL AND q.n IS NOT NULL) AS valid,
       idx.country, idx.safetyIndex, idx.riskLevel,
       coalesce(idx.country IS NOT NULL AND (q.level = 'All' OR idx.riskLevel = q.level), false) AS inView
FROM q LEFT JOIN idx ON idx.country = q.key
"""

VIEW_REQUEST_RANKINGS = f"""
WITH q AS (SELECT * FROM ({_REQUESTS}) WHERE level IS NOT NULL AND n IS NOT NULL),
idx AS ({SAFETY_INDEX}),
v AS (SELECT 'All' AS view, country, safetyIndex FROM idx
      UNION ALL SELECT riskLevel AS view, country, safetyIndex FROM idx),
r AS (SELECT *, row_number() OVER (PARTITION BY view ORDER BY safetyIndex DESC, country) AS d,
                row_number() OVER (PARTITION BY view ORDER BY safetyIndex, country) AS a FROM v)
SELECT q.request_id, (CASE WHEN q.n = 'All' THEN r.a ELSE r.d END)::INTEGER AS position, r.country, r.safetyIndex
FROM q JOIN r ON r.view = q.level
WHERE q.n = 'All' OR r.d <= CAST(q.n AS BIGINT)
"""

REGION_YEAR_MATRIX = f"""
SELECT region, year, count(*)::BIGINT AS incidents, sum(nkill + nwound)::BIGINT AS casualties,
       count(DISTINCT country)::BIGINT AS countries
FROM ({VALID_INCIDENTS}) GROUP BY region, year
"""

__all__ = [n for n in dir() if n.isupper()]


def _folded(expr: str) -> str:
    return f"lower(regexp_replace(nfc_normalize({expr}), '^[\\s\\p{{Z}}]+|[\\s\\p{{Z}}]+$', '', 'g'))"


# One row per country under all its spellings, from the latest version of each incident.
_RECONCILED_TOTALS = f"""
WITH valid AS (
    SELECT * FROM (SELECT eventid, received_at, {_CANONICAL} FROM ({CLEANED_ROWS}))
    WHERE country <> 'Unknown' AND year > 0),
latest AS (
    SELECT * FROM valid
    QUALIFY row_number() OVER (PARTITION BY eventid ORDER BY received_at DESC, year DESC, nkill DESC, nwound DESC,
        success DESC, suicide DESC, propertyDamage DESC, country DESC) = 1),
codes AS (SELECT {_folded('country')} AS folded, min(iso_alpha) AS iso_alpha FROM country_codes GROUP BY 1),
labels AS (SELECT iso_alpha, min(country) AS label FROM country_codes GROUP BY 1),
named AS (
    SELECT latest.* EXCLUDE (country), country AS spelling, iso_alpha, coalesce(label, {_folded('latest.country')}) AS country
    FROM latest LEFT JOIN codes ON {_folded('latest.country')} = folded LEFT JOIN labels USING (iso_alpha))
SELECT country, iso_alpha, count(DISTINCT spelling) AS spellings, {_TOTAL_SUMS}
FROM named GROUP BY country, iso_alpha
"""

RECONCILED_SAFETY_INDEX = f"""
SELECT country, iso_alpha, spellings, i.* EXCLUDE (country)
FROM ({_index_from_totals(_RECONCILED_TOTALS, order=False)}) i
JOIN (SELECT country, iso_alpha, spellings FROM ({_RECONCILED_TOTALS})) USING (country)
ORDER BY safetyIndex DESC, country
"""
