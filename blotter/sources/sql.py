"""Common table expressions (CTEs) shared by the packages' `sql` modules.

Those modules define each job's expected result in plain DuckDB SQL over the input tables. They prioritize
readability over performance, and the tests validate the Spark jobs against them.
"""

FIVE_BOROUGHS = "'BROOKLYN', 'MANHATTAN', 'BRONX', 'QUEENS', 'STATEN ISLAND'"


def day_sql(expr: str) -> str:
    """Return SQL that parses `expr` as an M/D/YYYY date, evaluating to null if it is invalid."""
    return f"""CASE WHEN regexp_full_match({expr}, '[0-9][0-9]?/[0-9][0-9]?/[0-9]{{4}}')
                     AND right({expr}, 4) <> '0000'
                    THEN CAST(try_strptime({expr}, '%m/%d/%Y') AS DATE) END"""


def _int32_sql(expr: str) -> str:
    return f"CASE WHEN regexp_full_match({expr}, ' *[+-]?[0-9]+ *') THEN TRY_CAST({expr} AS INTEGER)::BIGINT END"


WITH_INCIDENTS = f"""
WITH incidents AS (SELECT * REPLACE ({day_sql("date")} AS date) FROM crime),
dated AS (SELECT *, date_trunc('month', date)::DATE AS month_start FROM incidents WHERE date IS NOT NULL),
offences AS (
    SELECT dated.*, description, desc_specificity FROM dated JOIN crime_description ON id = crime_description_id
),
labelled AS (SELECT offences.*, name FROM offences JOIN jurisdiction ON id = jurisdiction_id),
located AS (
    SELECT * FROM incidents
    WHERE coord_x IS NOT NULL AND coord_y IS NOT NULL
      AND NOT (coord_x = 980061 AND coord_y = 200006) AND NOT (coord_x = 123 AND coord_y = 456)
),
boroughs AS (SELECT unnest([{FIVE_BOROUGHS}]) AS borough),
recorded AS (SELECT DISTINCT date FROM dated),
calendar AS (SELECT DATE '2012-01-01' + i::INTEGER AS date FROM range(366) AS days(i))"""

WITH_ENTRIES = f"""{WITH_INCIDENTS},
typed AS (
    SELECT entry_id, entered_at, {day_sql("date")} AS date, borough_code,
           CASE WHEN regexp_matches(borough_code, '^[1-5]')
                THEN [{FIVE_BOROUGHS}][left(borough_code, 1)::INTEGER] END AS borough,
           123 AS coord_x, 456 AS coord_y,
           {_int32_sql("crime_description_id")} AS crime_description_id,
           {_int32_sql("jurisdiction_id")} AS jurisdiction_id
    FROM entries
),
checked AS (
    SELECT *, CASE WHEN date IS NULL THEN 'date' WHEN borough IS NULL THEN 'borough'
                   WHEN crime_description_id IS NULL OR jurisdiction_id IS NULL THEN 'id' END AS reason
    FROM typed
),
accepted AS (SELECT * EXCLUDE (borough_code, reason) FROM checked WHERE reason IS NULL)"""

INCIDENTS_SQL = "SELECT date, borough, coord_x, coord_y, crime_description_id, jurisdiction_id FROM crime"
