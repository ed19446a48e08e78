"""Equivalent DuckDB SQL queries for the reports."""

from blotter.sources.sql import FIVE_BOROUGHS, WITH_INCIDENTS

_WITH_BOROUGH_DAYS = f"""{WITH_INCIDENTS},
borough_days AS (
    SELECT date, borough, coalesce(n, 0) AS n
    FROM (SELECT * FROM recorded, boroughs)
    LEFT JOIN (SELECT date, borough, count(*) AS n FROM dated GROUP BY ALL) USING (date, borough)
)"""

DAILY_CATEGORY_COUNTS_SQL = f"""{WITH_INCIDENTS}
SELECT date, borough, description, count(*) AS n FROM offences WHERE year(date) = 2012 GROUP BY ALL
"""

MONTHLY_CATEGORY_BREAKDOWN_SQL = f"""{WITH_INCIDENTS}
SELECT month(date)::INTEGER AS month, borough, crime_description_id, desc_specificity, count(*) AS n
FROM offences WHERE year(date) = 2012 AND lower(description) = 'grand larceny' GROUP BY ALL
"""

MONTHLY_BOROUGH_SHARE_SQL = f"""{WITH_INCIDENTS},
counts AS (
    SELECT month(date)::INTEGER AS month, borough, count(*) AS n
    FROM dated WHERE year(date) = 2012 AND crime_description_id < 44 GROUP BY ALL
)
SELECT *, (100 * n // sum(n) OVER (PARTITION BY month))::BIGINT AS pct FROM counts
"""

HOTSPOT_REPORT_SQL = """
WITH hotspot AS (
    SELECT borough, count(*) AS borough_total FROM crime WHERE borough IS NOT NULL
    GROUP BY ALL ORDER BY borough_total DESC, borough LIMIT 1
),
types AS (
    SELECT borough, borough_total, min(description) AS description, desc_specificity, count(*) AS n
    FROM crime JOIN hotspot USING (borough) JOIN crime_description ON id = crime_description_id GROUP BY ALL
)
SELECT borough, borough_total, (row_number() OVER (ORDER BY n DESC, desc_specificity NULLS FIRST))::INTEGER AS rank,
       description, desc_specificity, n
FROM types QUALIFY rank <= 3
"""

DAILY_COUNT_SUMMARY_SQL = f"""{WITH_INCIDENTS},
daily AS (SELECT date, count(*) AS n FROM dated GROUP BY ALL),
centre AS (SELECT count(*) AS n_days, (sum(n) // count(*))::BIGINT AS mean FROM daily),
spread AS (SELECT (sum((n - mean) * (n - mean)) // count(*))::BIGINT AS variance FROM daily, centre)
SELECT *, floor(sqrt(variance))::BIGINT AS stddev
FROM (SELECT date AS busiest_day, n AS busiest_n FROM daily ORDER BY n DESC, date LIMIT 1),
     (SELECT date AS quietest_day, n AS quietest_n FROM daily ORDER BY n, date DESC LIMIT 1), centre, spread
"""

BOROUGH_TOP_OFFENCES_SQL = """
WITH counts AS (
    SELECT borough, description, desc_specificity, count(*) AS n
    FROM crime JOIN crime_description ON id = crime_description_id GROUP BY ALL
)
SELECT borough, (row_number() OVER ranking)::INTEGER AS rank, description, desc_specificity, n
FROM counts
WINDOW ranking AS (PARTITION BY borough ORDER BY n DESC, desc_specificity NULLS FIRST, description NULLS FIRST)
QUALIFY rank <= 3
"""

MONTHLY_CATEGORY_SHARE_SQL = f"""{WITH_INCIDENTS},
counts AS (SELECT upper(description) AS category, month_start, borough, count(*) AS n FROM offences GROUP BY ALL)
SELECT *, (100 * n // sum(n) OVER (PARTITION BY category, month_start))::BIGINT AS pct FROM counts
"""

INCIDENT_ROLLUP_SQL = f"""{WITH_INCIDENTS},
described AS (
    SELECT date_trunc('month', date)::DATE AS month_start, borough, description
    FROM incidents LEFT JOIN crime_description ON id = crime_description_id
)
SELECT month_start, borough, description, grouping(month_start) = 1 AS all_months,
       grouping(borough) = 1 AS all_boroughs, grouping(description) = 1 AS all_descriptions, count(*) AS n
FROM described GROUP BY CUBE (month_start, borough, description) HAVING count(*) > 0
"""

CATEGORY_BOROUGH_CROSSTAB_SQL = f"""{WITH_INCIDENTS}
SELECT month_start, description,
       count(*) FILTER (borough = 'BROOKLYN') AS brooklyn, count(*) FILTER (borough = 'MANHATTAN') AS manhattan,
       count(*) FILTER (borough = 'BRONX') AS bronx, count(*) FILTER (borough = 'QUEENS') AS queens,
       count(*) FILTER (borough = 'STATEN ISLAND') AS staten_island,
       count(*) FILTER (borough IS NULL OR borough NOT IN ({FIVE_BOROUGHS})) AS other, count(*) AS total
FROM offences GROUP BY ALL
"""

BOROUGH_CATEGORY_CONCENTRATION_SQL = f"""
WITH named AS (
    SELECT borough, description FROM crime JOIN crime_description ON id = crime_description_id
    WHERE borough IN ({FIVE_BOROUGHS}) AND description IS NOT NULL
),
pairings AS (
    SELECT borough, description, in_borough * in_category / (SELECT count(*) FROM named) AS expected
    FROM (SELECT borough, count(*) AS in_borough FROM named GROUP BY ALL),
         (SELECT description, count(*) AS in_category FROM named GROUP BY ALL)
)
SELECT borough, description, coalesce(found, 0) AS n, expected, coalesce(found, 0) / expected AS quotient
FROM pairings LEFT JOIN (SELECT *, count(*) AS found FROM named GROUP BY ALL) USING (borough, description)
"""

JURISDICTION_WORKLOAD_SQL = f"""{WITH_INCIDENTS},
daily AS (SELECT jurisdiction_id AS force, date, count(*) AS cases FROM dated GROUP BY ALL),
handled AS (
    SELECT jurisdiction_id AS force, borough, description
    FROM crime LEFT JOIN crime_description ON id = crime_description_id
)
SELECT id AS jurisdiction_id, name,
       (SELECT count(*) FROM handled WHERE force = id) AS n,
       (SELECT count(*) FROM daily WHERE force = id) AS n_days,
       (SELECT date FROM daily WHERE force = id ORDER BY cases DESC, date LIMIT 1) AS peak_day,
       coalesce((SELECT max(cases) FROM daily WHERE force = id), 0) AS peak_n,
       (SELECT borough FROM handled WHERE force = id AND borough IS NOT NULL
        GROUP BY borough ORDER BY count(*) DESC, borough LIMIT 1) AS top_borough,
       (SELECT description FROM handled WHERE force = id AND description IS NOT NULL
        GROUP BY description ORDER BY count(*) DESC, description LIMIT 1) AS top_description
FROM jurisdiction
"""

MONTHLY_BOROUGH_RANKING_SQL = f"""{WITH_INCIDENTS},
counts AS (
    SELECT description, month_start, borough, count(*) AS found FROM offences
    WHERE borough IN ({FIVE_BOROUGHS}) AND description IS NOT NULL GROUP BY ALL
),
ranked AS (
    SELECT description, month_start, borough, coalesce(found, 0) AS n,
           (rank() OVER (PARTITION BY description, month_start ORDER BY coalesce(found, 0) DESC))::INTEGER AS rank
    FROM (SELECT DISTINCT description, month_start, boroughs.borough FROM counts, boroughs)
    LEFT JOIN counts USING (description, month_start, borough)
)
SELECT ranked.*, earlier.rank - ranked.rank AS rank_change
FROM ranked LEFT JOIN ranked AS earlier
  ON earlier.description = ranked.description AND earlier.borough = ranked.borough
 AND earlier.month_start + INTERVAL 1 MONTH = ranked.month_start
"""

YEAR_OVER_YEAR_CHANGE_SQL = f"""{WITH_INCIDENTS},
counts AS (SELECT month_start, borough, description, count(*) AS found FROM offences GROUP BY ALL),
wanted AS (
    SELECT month_start, borough, description FROM counts
    UNION
    SELECT (month_start + INTERVAL 1 YEAR)::DATE, borough, description FROM counts
    WHERE (month_start + INTERVAL 1 YEAR)::DATE IN (SELECT month_start FROM counts)
),
history AS (
    SELECT w.*, found, year(w.month_start) - year(c.month_start) AS years_back,
           month(w.month_start) - month(c.month_start) AS months_back
    FROM wanted AS w JOIN counts AS c
      ON w.borough IS NOT DISTINCT FROM c.borough AND w.description IS NOT DISTINCT FROM c.description
),
sums AS (
    SELECT month_start, borough, description,
           sum(if(years_back = 0 AND months_back = 0, found, 0))::BIGINT AS n,
           sum(if(years_back = 1 AND months_back = 0, found, 0))::BIGINT AS n_prior,
           sum(if(years_back = 0 AND months_back >= 0, found, 0))::BIGINT AS ytd,
           sum(if(years_back = 1 AND months_back >= 0, found, 0))::BIGINT AS ytd_prior
    FROM history GROUP BY ALL
)
SELECT *, 100 * (ytd - ytd_prior) / nullif(ytd_prior, 0) AS ytd_change_pct FROM sums
"""

CATEGORY_LEVEL_SHIFT_SQL = f"""{WITH_INCIDENTS},
counts AS (SELECT date, description, count(*) AS n FROM offences WHERE description IS NOT NULL GROUP BY ALL),
grid AS (
    SELECT date, description, city_n, coalesce(n, 0) AS own_n
    FROM (SELECT * FROM (SELECT date, sum(n) AS city_n FROM counts GROUP BY ALL),
                        (SELECT DISTINCT description FROM counts))
    LEFT JOIN counts USING (date, description)
),
cuts AS (
    SELECT description, date, sum(own_n) OVER so_far - own_n AS own, sum(city_n) OVER so_far - city_n AS city,
           sum(own_n) OVER whole AS own_total, sum(city_n) OVER whole AS city_total
    FROM grid WINDOW whole AS (PARTITION BY description), so_far AS (PARTITION BY description ORDER BY date)
)
SELECT description, date AS shift_day, own / city AS share_before,
       (own_total - own) / (city_total - city) AS share_after
FROM cuts WHERE city > 0
QUALIFY row_number() OVER (PARTITION BY description ORDER BY abs(own * city_total - city * own_total) DESC, date) = 1
"""

BOROUGH_DAILY_STATISTICS_SQL = f"""{WITH_INCIDENTS},
counts AS (SELECT date, borough, description, count(*) AS n FROM offences GROUP BY ALL),
series AS (
    SELECT g.*, r.date, coalesce(c.n, 0) AS n
    FROM (SELECT DISTINCT year(date)::INTEGER AS year, borough, description FROM counts) AS g
    JOIN recorded AS r ON year(r.date) = g.year
    LEFT JOIN counts AS c ON c.date = r.date AND c.borough IS NOT DISTINCT FROM g.borough
                         AND c.description IS NOT DISTINCT FROM g.description
),
placed AS (
    SELECT *, count(*) OVER (PARTITION BY year, borough, description ORDER BY n) AS at_most,
           count(*) OVER (PARTITION BY year, borough, description) AS n_days
    FROM series
)
SELECT year, borough, description, avg(n) AS mean, stddev_pop(n) AS stddev,
       min(n) FILTER (100 * at_most >= 50 * n_days) AS median, min(n) FILTER (100 * at_most >= 95 * n_days) AS p95,
       count(*) FILTER (n = 0) AS n_zero_days, first(date ORDER BY n DESC, date) AS busiest_day, max(n) AS busiest_n
FROM placed GROUP BY year, borough, description
"""

ROLLING_BOROUGH_COUNTS_SQL = f"""{_WITH_BOROUGH_DAYS}
SELECT today.date, today.borough, today.n,
       sum(if(today.date - past.date < 7, past.n, 0))::BIGINT AS n_7,
       sum(if(today.date - past.date < 28, past.n, 0))::BIGINT AS n_28,
       sum(if(today.date - past.date BETWEEN 28 AND 55, past.n, 0))::BIGINT AS n_prior_28,
       sum(if(year(today.date) = year(past.date), past.n, 0))::BIGINT AS ytd
FROM borough_days AS today JOIN borough_days AS past ON past.borough = today.borough AND past.date <= today.date
GROUP BY ALL
"""

WEEKDAY_PROFILE_SQL = f"""{WITH_INCIDENTS},
weekdays AS (SELECT isodow(date)::INTEGER AS weekday, count(*) AS n_days FROM recorded GROUP BY ALL),
categories AS (
    SELECT description, count(*) / (SELECT count(*) FROM recorded) AS average FROM offences GROUP BY description
),
counts AS (SELECT description, isodow(date) AS weekday, count(*) AS found FROM offences GROUP BY ALL)
SELECT g.description, g.weekday, coalesce(found, 0) AS n, coalesce(found, 0) / n_days AS per_day,
       coalesce(found, 0) / n_days / average AS ratio
FROM (SELECT * FROM categories, weekdays) AS g
LEFT JOIN counts AS c ON c.weekday = g.weekday AND c.description IS NOT DISTINCT FROM g.description
"""

DAILY_SPIKES_SQL = f"""{_WITH_BOROUGH_DAYS},
baselines AS (
    SELECT today.date, today.borough, today.n, avg(past.n) AS mean, stddev_pop(past.n) AS stddev,
           count(*) AS k, sum(past.n) AS total, sum(past.n * past.n) AS squares
    FROM borough_days AS today
    JOIN borough_days AS past ON past.borough = today.borough AND today.date - past.date BETWEEN 1 AND 28
    GROUP BY ALL
)
SELECT date, borough, n, mean, stddev, if(n > mean, 'high', 'low') AS direction
FROM baselines WHERE k >= 21 AND (k * n - total) * (k * n - total) > 9 * (k * squares - total * total)
"""

BUSY_DAY_STREAKS_SQL = f"""{WITH_INCIDENTS},
counts AS (
    SELECT borough, description, date, count(*) AS found FROM offences
    WHERE borough IN ({FIVE_BOROUGHS}) AND description IS NOT NULL GROUP BY ALL
),
busy AS (
    SELECT * FROM counts
    QUALIFY found * (SELECT count(*) FROM recorded) > sum(found) OVER (PARTITION BY borough, description)
),
starts AS (
    SELECT *, if(lag(date) OVER (PARTITION BY borough, description ORDER BY date) = date - 1, NULL, date) AS opens
    FROM busy
),
runs AS (SELECT *, max(opens) OVER (PARTITION BY borough, description ORDER BY date) AS first_day FROM starts)
SELECT borough, description, first_day, max(date) AS last_day, count(*)::INTEGER AS n_days, sum(found)::BIGINT AS n
FROM runs GROUP BY ALL HAVING count(*) >= 3
"""
