"""DuckDB SQL equivalents of the audits that do not parse XML."""

from blotter.sources.sql import FIVE_BOROUGHS, WITH_INCIDENTS, day_sql

INCIDENT_QUALITY_PROFILE_SQL = f"""{WITH_INCIDENTS},
faults AS (
    SELECT CASE WHEN coord_x IS NULL OR coord_y IS NULL THEN 'unlocated'
                WHEN coord_x = 980061 AND coord_y = 200006 THEN 'imported'
                WHEN coord_x = 123 AND coord_y = 456 THEN 'typed' ELSE 'located' END AS origin,
           date IS NULL AS bad_date, coalesce(borough NOT IN ({FIVE_BOROUGHS}), true) AS bad_borough,
           NOT EXISTS (FROM crime_description WHERE id = crime_description_id) AS bad_offence,
           NOT EXISTS (FROM jurisdiction WHERE id = jurisdiction_id) AS bad_jurisdiction
    FROM incidents
)
SELECT origin, count(*) AS n, count(*) FILTER (bad_date) AS n_bad_date, count(*) FILTER (bad_borough) AS n_bad_borough,
       count(*) FILTER (bad_offence) AS n_bad_offence, count(*) FILTER (bad_jurisdiction) AS n_bad_jurisdiction,
       count(*) FILTER (NOT (bad_date OR bad_borough OR bad_offence OR bad_jurisdiction)) AS n_clean
FROM faults GROUP BY origin
"""

ORPHAN_IDS_SQL = f"""{WITH_INCIDENTS},
orphans AS (
    SELECT 'offence' AS kind, crime_description_id AS id, date
    FROM incidents ANTI JOIN crime_description AS d ON d.id = crime_description_id
    UNION ALL
    SELECT 'jurisdiction', jurisdiction_id, date FROM incidents ANTI JOIN jurisdiction AS j ON j.id = jurisdiction_id
)
SELECT kind, id, count(*) AS n, min(date) AS first_day, max(date) AS last_day FROM orphans GROUP BY ALL
"""

OFFENCE_CATALOG_USAGE_SQL = """
WITH used AS (
    SELECT id, (SELECT count(*) FROM crime WHERE crime_description_id = id) AS n,
           (SELECT coalesce(min(twin.id), -1) FROM crime_description AS twin
            WHERE twin.description = d.description AND twin.desc_specificity = d.desc_specificity) AS resolves_to
    FROM crime_description AS d
)
SELECT id, n, (row_number() OVER by_use)::INTEGER AS rank,
       sum(n) OVER by_use / nullif(sum(n) OVER (), 0) AS cumulative_share, resolves_to
FROM used WINDOW by_use AS (ORDER BY n DESC, id)
"""

LARCENY_RULE_AUDIT_SQL = f"""{WITH_INCIDENTS},
rules AS (
    SELECT month(date)::INTEGER AS month, borough, coalesce(crime_description_id < 44, false) AS by_id,
           coalesce(lower(description) = 'grand larceny', false) AS by_name
    FROM dated LEFT JOIN crime_description ON id = crime_description_id WHERE year(date) = 2012
)
SELECT month, borough, count(*) FILTER (by_id AND by_name) AS n_both, count(*) FILTER (NOT by_name) AS n_id_only,
       count(*) FILTER (NOT by_id) AS n_name_only
FROM rules WHERE by_id OR by_name GROUP BY month, borough
"""

REPEATED_INCIDENTS_SQL = f"""{WITH_INCIDENTS}
SELECT date, borough, coord_x, coord_y, crime_description_id, jurisdiction_id, count(*) AS copies,
       coalesce((coord_x = 980061 AND coord_y = 200006) OR (coord_x = 123 AND coord_y = 456), false) AS placeholder
FROM dated GROUP BY ALL HAVING count(*) > 1
"""

REPAIRS_SQL = f"""{WITH_INCIDENTS},
dates AS (
    SELECT date AS raw, trim(date, ' ') AS bare, string_split_regex(trim(date, ' '), '[-/]') AS part, count(*) AS n
    FROM crime WHERE date IS NOT NULL AND {day_sql("date")} IS NULL GROUP BY date
),
reordered AS (
    SELECT raw, n,
           CASE WHEN bare SIMILAR TO '[0-9]{{4}}-[0-9]+-[0-9]+' THEN concat_ws('/', part[2], part[3], part[1])
                WHEN bare SIMILAR TO '[0-9]+-[0-9]+-[0-9]+' THEN concat_ws('/', part[1], part[2], part[3])
                WHEN bare SIMILAR TO '[0-9]+/[0-9]+/[0-9][0-9]' THEN concat_ws('/', part[1], part[2], '20' || part[3])
                ELSE bare END AS slashed
    FROM dates
),
names AS (SELECT borough AS raw, count(*) AS n FROM crime WHERE borough NOT IN ({FIVE_BOROUGHS}) GROUP BY ALL)
SELECT 'date' AS field, raw, strftime({day_sql("slashed")}, '%m/%d/%Y') AS repaired, n FROM reordered
UNION ALL
SELECT 'borough', raw, borough, n
FROM names LEFT JOIN boroughs
  ON levenshtein(regexp_replace(upper(regexp_replace(trim(raw, ' '), ' +', ' ', 'g')), '[^ -~]', '?', 'g'),
                 borough) <= 1
"""
