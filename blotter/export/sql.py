"""DuckDB reference queries for the export jobs."""

from blotter.sources.sql import FIVE_BOROUGHS, WITH_ENTRIES, WITH_INCIDENTS

LABELLED_INCIDENTS_SQL = f"""{WITH_INCIDENTS}
SELECT date, borough, description AS desc_crime, desc_specificity, name AS jurisdiction FROM labelled
"""

EXPORTED_DAYS_SQL = f"""{WITH_INCIDENTS}
SELECT date, strftime(date, 'NYP_%m_%d_%Y.xml') AS file_name, count(jurisdiction_id) AS n_incidents
FROM calendar LEFT JOIN labelled USING (date) GROUP BY date
"""

CHANGED_DAYS_SQL = f"""{WITH_ENTRIES},
exported AS (
    SELECT date, true AS in_time FROM labelled
    UNION ALL
    SELECT date, entered_at < TIMESTAMP '2012-12-01' FROM accepted
    WHERE crime_description_id IN (SELECT id FROM crime_description)
      AND jurisdiction_id IN (SELECT id FROM jurisdiction)
)
SELECT date, count(*) FILTER (in_time) AS n_before, count(in_time) AS n_incidents,
       n_before <> n_incidents AS rewritten
FROM calendar LEFT JOIN exported USING (date) GROUP BY date
"""

SPLIT_DOCUMENTS_SQL = f"""{WITH_INCIDENTS},
placed AS (
    SELECT date, coalesce(borough, '') AS written,
           (row_number() OVER (PARTITION BY date ORDER BY coalesce(borough, '')) - 1) // 100 AS hundred
    FROM labelled
)
SELECT date, (coalesce(hundred, 0) + 1)::INTEGER AS piece, count(written) AS n_incidents,
       min(written) AS first_borough, max(written) AS last_borough
FROM calendar LEFT JOIN placed USING (date) GROUP BY ALL
"""

ROUND_TRIP_SQL = f"""{WITH_INCIDENTS},
sides AS (
    SELECT date, crime_description_id, jurisdiction_id, true AS exported FROM labelled
    UNION ALL
    SELECT date,
           (SELECT coalesce(min(id), -1) FROM crime_description AS d
            WHERE d.description = coalesce(l.description, '')
              AND d.desc_specificity = coalesce(l.desc_specificity, '')),
           (SELECT coalesce(min(id), -1) FROM jurisdiction AS j WHERE j.name = coalesce(l.name, '')),
           false
    FROM labelled AS l
)
SELECT month(date)::INTEGER AS month, crime_description_id, jurisdiction_id,
       count(*) FILTER (exported) AS n_exported, count(*) FILTER (NOT exported) AS n_imported
FROM sides WHERE year(date) = 2012 GROUP BY ALL
"""

MIRRORED_DAYS_SQL = f"""{WITH_ENTRIES},
sent AS (
    SELECT date, crime_description_id, jurisdiction_id, true AS in_time FROM dated
    UNION ALL
    SELECT date, crime_description_id, jurisdiction_id, entered_at < TIMESTAMP '2012-12-01' FROM accepted
),
received AS (
    SELECT date, in_time,
           EXISTS (SELECT 1 FROM crime_description AS c WHERE c.description = coalesce(d.description, '')
                   AND c.desc_specificity = coalesce(d.desc_specificity, ''))
           AND EXISTS (SELECT 1 FROM jurisdiction AS c WHERE c.name = coalesce(j.name, '')) AS resolved
    FROM sent JOIN crime_description AS d ON d.id = crime_description_id
              JOIN jurisdiction AS j ON j.id = jurisdiction_id
)
SELECT strftime(date, 'NYP_%m_%d_%Y.xml') AS file_name, date AS name_date, date,
       least(1 + count(*) FILTER (NOT in_time), 2) AS n_versions, count(*) FILTER (in_time) AS n_first,
       count(in_time) AS n_stored, count(*) FILTER (NOT resolved) AS n_unresolved
FROM calendar LEFT JOIN received USING (date) GROUP BY date
"""


def _open_data_round(
    round_number: int, level: str, eligible: str, size: int | None = None
) -> str:
    """Build a CTE that sets `place` for eligible unassigned rows when at least five share an area at this level."""
    size = size or "NULL"
    place = f"""{{level: '{level}', cell_size: {size}::INTEGER, cell_x: floor(coord_x / {size})::INTEGER,
        cell_y: floor(coord_y / {size})::INTEGER, borough: {"borough" if level == "borough" else "NULL::VARCHAR"}}}"""
    return f"""round_{round_number} AS (
    SELECT * REPLACE (CASE WHEN place IS NULL AND {eligible} AND count(*) FILTER (place IS NULL AND {eligible})
                      OVER (PARTITION BY month_start, description, {place}) >= 5 THEN {place} ELSE place END AS place)
    FROM round_{round_number - 1}
)"""


OPEN_DATA_SQL = f"""{WITH_INCIDENTS},
round_0 AS (
    SELECT *, NULL AS place, coord_x IS NOT NULL AND coord_y IS NOT NULL
           AND [coord_x, coord_y] NOT IN ([980061, 200006], [123, 456]) AS is_located
    FROM offences WHERE description IS NOT NULL
),
{", ".join(_open_data_round(number + 1, "cell", "is_located", 500 << number) for number in range(6))},
{_open_data_round(7, "borough", f"borough IN ({FIVE_BOROUGHS})")},
{_open_data_round(8, "city", "true")},
published AS (SELECT month_start, description, place, count(*) AS n FROM round_8 WHERE place IS NOT NULL GROUP BY ALL)
SELECT month_start, description, place.*, n FROM published
"""

# `n_bytes` is omitted because file size depends on the layout.
HANDED_OVER_FILES_SQL = f"""{WITH_INCIDENTS}
SELECT strftime(date, 'NYP_%m_%d_%Y.xml') AS file_name, date, count(jurisdiction_id) AS n_incidents,
       count(DISTINCT coalesce(borough, '')) FILTER (jurisdiction_id IS NOT NULL) AS n_boroughs
FROM calendar LEFT JOIN labelled USING (date) GROUP BY date
"""
