"""DuckDB SQL reference queries for the final results of streaming jobs with no XML input and no batch equivalent."""

from blotter.sources.sql import FIVE_BOROUGHS, WITH_ENTRIES, WITH_INCIDENTS

STORED_SUBMISSIONS_SQL = (
    f"{WITH_ENTRIES} SELECT DISTINCT * EXCLUDE (entered_at) FROM accepted"
)

DAYS_OVER_THRESHOLD_SQL = f"""{WITH_INCIDENTS},
daily AS (SELECT date, borough, count(*) AS n FROM dated WHERE borough IN ({FIVE_BOROUGHS}) GROUP BY ALL),
history AS (
    SELECT borough, n, sum(n) OVER (PARTITION BY borough) // count(*) OVER (PARTITION BY borough) AS mean
    FROM daily WHERE year(date) = 2011
),
limits AS (
    SELECT borough, (mean + 2 * floor(sqrt(sum((n - mean) * (n - mean)) // count(*))))::BIGINT AS threshold
    FROM history GROUP BY borough, mean
)
SELECT date, borough, threshold, n FROM daily JOIN limits USING (borough) WHERE year(date) >= 2012 AND n > threshold
"""

ENTRY_REJECT_RATES_SQL = f"""{WITH_ENTRIES}
SELECT entered_at::DATE - back::INTEGER AS window_start, count(*) AS n, count(*) FILTER (reason = 'date') AS n_date,
       count(*) FILTER (reason = 'borough') AS n_borough, count(*) FILTER (reason = 'id') AS n_id,
       count(reason) / count(*) AS reject_rate
FROM checked, range(7) AS days(back) GROUP BY window_start
"""
