"""DuckDB reference queries for the pipelines that do not read XML."""

from blotter.export.sql import EXPORTED_DAYS_SQL
from blotter.reports.sql import (
    DAILY_CATEGORY_COUNTS_SQL,
    DAILY_COUNT_SUMMARY_SQL,
    HOTSPOT_REPORT_SQL,
    MONTHLY_BOROUGH_SHARE_SQL,
    MONTHLY_CATEGORY_BREAKDOWN_SQL,
)
from blotter.sources.sql import WITH_ENTRIES, WITH_INCIDENTS, day_sql

REQUEST_OUTCOMES_SQL = f"""
WITH requests AS (
    SELECT request_id, CASE WHEN regexp_matches(choice, '^[1-9]') THEN left(choice, 1)::INTEGER END AS job,
           {day_sql("argument || '/2012'")} AS asked_day,
           CASE WHEN regexp_full_match(argument, '0?[1-9]|1[012]') THEN argument::INTEGER END AS asked_month
    FROM report_requests
),
judged AS (
    SELECT *, CASE WHEN job IS NULL THEN 'bad_choice' WHEN job IN (1, 3, 9) THEN 'skipped'
                   WHEN job IN (2, 4) AND asked_day IS NULL OR job = 5 AND asked_month IS NULL THEN 'bad_argument'
                   ELSE 'done' END AS status
    FROM requests
)
SELECT request_id, job, status,
       CASE WHEN status <> 'done' THEN NULL
            WHEN job = 2 THEN (SELECT n_incidents FROM ({EXPORTED_DAYS_SQL}) WHERE date = asked_day)
            WHEN job = 4 THEN (SELECT count(*) FROM ({DAILY_CATEGORY_COUNTS_SQL}) WHERE date = asked_day)
            WHEN job = 5 THEN (SELECT count(*) FROM ({MONTHLY_CATEGORY_BREAKDOWN_SQL}) WHERE month = asked_month)
            WHEN job = 6 THEN (SELECT count(*) FROM ({MONTHLY_BOROUGH_SHARE_SQL}))
            WHEN job = 7 THEN (SELECT count(*) FROM ({HOTSPOT_REPORT_SQL}))
            ELSE (SELECT count(*) FROM ({DAILY_COUNT_SUMMARY_SQL})) END AS n_rows
FROM judged
"""

OFFENCE_CASELOADS_SQL = """
SELECT *, (SELECT count(*) FROM crime WHERE crime_description_id = id) AS n FROM crime_description
"""

JURISDICTION_CASELOADS_SQL = "SELECT *, (SELECT count(*) FROM crime WHERE jurisdiction_id = id) AS n FROM jurisdiction"

APPENDED_INCIDENTS_SQL = f"""{WITH_ENTRIES}
SELECT * EXCLUDE (month_start) FROM dated UNION ALL SELECT * EXCLUDE (entry_id, entered_at) FROM accepted
"""

WRITTEN_RECORDS_SQL = f"""{WITH_INCIDENTS}
SELECT strftime(date, '%d') AS jour, strftime(date, '%m') AS mois, coalesce(borough, '') AS borough,
       coalesce(description, '') AS desc_crime, coalesce(desc_specificity, '') AS desc_specificity,
       coalesce(name, '') AS jurisdiction
FROM labelled WHERE year(date) = 2012
"""

TYPED_ENTRIES_SQL = f"{WITH_ENTRIES} SELECT entry_id, date, crime_description_id, jurisdiction_id FROM typed"

ENTRY_BOROUGHS_SQL = f"{WITH_ENTRIES} SELECT entry_id, borough_code, borough FROM typed"

ENTRY_COORDINATES_SQL = "SELECT *, 123 AS coord_x, 456 AS coord_y FROM entries"

REQUESTED_MONTH_KEYS_SQL = """
SELECT request_id, argument, if(length(argument) = 1, '0' || argument, argument) AS month_key
FROM report_requests WHERE left(choice, 1) = '5'
"""

INCIDENTS_OF_DAY_SQL = (
    f"SELECT * FROM crime WHERE {day_sql('date')} = DATE '2012-01-01'"
)

INCIDENTS_OF_MONTH_SQL = (
    f"SELECT * FROM crime WHERE strftime({day_sql('date')}, '%Y-%m') = '2012-01'"
)

LARCENIES_BY_ID_SQL = "SELECT * FROM crime WHERE crime_description_id < 44"

INCIDENTS_WITH_OFFENCES_SQL = """
SELECT crime_description_id, date, borough, coord_x, coord_y, jurisdiction_id, description, desc_specificity
FROM crime JOIN crime_description ON id = crime_description_id
"""

LARCENIES_BY_NAME_SQL = (
    f"{INCIDENTS_WITH_OFFENCES_SQL} WHERE lower(description) = 'grand larceny'"
)

INCIDENTS_WITH_LABELS_SQL = f"""
SELECT jurisdiction_id, * EXCLUDE (id, jurisdiction_id)
FROM ({INCIDENTS_WITH_OFFENCES_SQL}) JOIN jurisdiction ON id = jurisdiction_id
"""

REPORT_ROWS_SQL = f"""
SELECT date, borough, description AS desc_crime, desc_specificity, name AS jurisdiction
FROM ({INCIDENTS_WITH_LABELS_SQL})
"""

BOROUGH_CATEGORY_COUNTS_SQL = f"""
SELECT borough, description, count(*) AS n FROM ({INCIDENTS_WITH_OFFENCES_SQL})
GROUP BY ALL ORDER BY borough NULLS FIRST, description NULLS FIRST
"""

BOROUGH_OFFENCE_COUNTS_SQL = f"""
SELECT borough, crime_description_id, desc_specificity, count(*) AS n FROM ({INCIDENTS_WITH_OFFENCES_SQL})
GROUP BY ALL ORDER BY borough NULLS FIRST, crime_description_id
"""

MONTH_BOROUGH_COUNTS_SQL = f"""{WITH_INCIDENTS}
SELECT month(date)::INTEGER AS month, borough, count(*) AS n FROM dated WHERE year(date) = 2012 GROUP BY ALL
"""

MONTH_TOTALS_SQL = f"SELECT *, (sum(n) OVER (PARTITION BY month))::BIGINT AS total FROM ({MONTH_BOROUGH_COUNTS_SQL})"

MONTH_PERCENTAGES_SQL = f"SELECT *, 100 * n // total AS pct FROM ({MONTH_TOTALS_SQL})"

BOROUGH_COUNTS_SQL = "SELECT borough, count(*) AS n FROM crime GROUP BY borough"

HIGHEST_BOROUGH_COUNT_SQL = f"SELECT max(n) AS n FROM ({BOROUGH_COUNTS_SQL})"

HOTSPOT_BOROUGH_SQL = (
    f"{BOROUGH_COUNTS_SQL} HAVING borough IS NOT NULL ORDER BY n DESC, borough LIMIT 1"
)

HOTSPOT_INCIDENTS_SQL = (
    f"SELECT * FROM crime WHERE borough = (SELECT borough FROM ({HOTSPOT_BOROUGH_SQL}))"
)

SPECIFICITY_COUNTS_SQL = f"""
SELECT desc_specificity, min(description) AS description, count(*) AS n
FROM ({INCIDENTS_WITH_OFFENCES_SQL}) GROUP BY desc_specificity
"""

CITYWIDE_TOP_OFFENCES_SQL = f"""
SELECT (row_number() OVER (ORDER BY n DESC, desc_specificity NULLS FIRST))::INTEGER AS rank,
       description, desc_specificity, n
FROM ({SPECIFICITY_COUNTS_SQL}) QUALIFY rank <= 3
"""

DAILY_COUNTS_SQL = (
    f"{WITH_INCIDENTS} SELECT date, count(*) AS n FROM dated GROUP BY date"
)

DAILY_HEADERS_SQL = f"SELECT *, strftime(date, '%d') AS jour, strftime(date, '%m') AS mois FROM ({DAILY_COUNTS_SQL})"

DAILY_FILE_NAMES_SQL = f"SELECT *, strftime(date, 'NYP_%m_%d_%Y.xml') AS file_name FROM ({DAILY_COUNTS_SQL})"

BUSIEST_AND_QUIETEST_DAY_SQL = f"""
SELECT busiest_day, busiest_n, quietest_day, quietest_n FROM ({DAILY_COUNT_SUMMARY_SQL})
"""

DAILY_COUNT_STDDEV_SQL = f"""
SELECT max(mean) AS mean, max(variance) AS variance, max(stddev) AS stddev FROM ({DAILY_COUNT_SUMMARY_SQL})
"""

DAILY_COUNT_VARIANCE_SQL = f"SELECT mean, variance FROM ({DAILY_COUNT_STDDEV_SQL})"

MEAN_DAILY_COUNT_SQL = f"SELECT mean FROM ({DAILY_COUNT_STDDEV_SQL})"

RETENTION_SUMMARY_SQL = f"""{WITH_ENTRIES},
everything AS (
    SELECT date, borough, crime_description_id, jurisdiction_id FROM dated
    UNION ALL
    SELECT date, borough, crime_description_id, jurisdiction_id FROM accepted
),
counted AS (SELECT *, date < DATE '2012-03-15' AS old, count(*) AS n FROM everything GROUP BY ALL)
SELECT date_trunc('month', date)::DATE AS month_start, borough,
       coalesce(sum(n) FILTER (NOT old), 0)::BIGINT AS n_live, count(*) FILTER (old) AS n_groups,
       coalesce(sum(n) FILTER (old), 0)::BIGINT AS n_archived
FROM counted GROUP BY ALL
"""
