"""DuckDB SQL equivalents of the results of the non-XML ingestion jobs."""

from blotter.sources.sql import WITH_ENTRIES, WITH_INCIDENTS

STORE_CONTENTS_SQL = f"""{WITH_INCIDENTS}
SELECT date_trunc('month', date)::DATE AS month_start, count(*) AS n, count(DISTINCT date) AS n_days,
       count(*) FILTER (crime_description_id IN (SELECT id FROM crime_description)
                        AND jurisdiction_id IN (SELECT id FROM jurisdiction)) AS n_labelled
FROM incidents GROUP BY month_start
"""

APPENDED_ENTRIES_SQL = f"""{WITH_ENTRIES}
SELECT * EXCLUDE (entered_at) FROM accepted
UNION ALL BY NAME
SELECT entry_id, reason FROM checked WHERE reason IS NOT NULL
"""
