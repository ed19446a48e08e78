"""DuckDB SQL reference queries for the spatial reports, using brute-force pairwise comparison."""

from blotter.sources.sql import WITH_INCIDENTS

_WITH_RECURSION = WITH_INCIDENTS.replace("WITH", "WITH RECURSIVE", 1)

GRID_HOTSPOTS_SQL = f"""{WITH_INCIDENTS},
cells AS (
    SELECT date_trunc('month', date)::DATE AS month_start, floor(coord_x / 1000)::INTEGER AS cell_x,
           floor(coord_y / 1000)::INTEGER AS cell_y, count(*) AS n
    FROM located WHERE date IS NOT NULL GROUP BY ALL
),
scored AS (
    SELECT here.month_start, here.cell_x, here.cell_y, here.n, sum(near.n)::BIGINT AS score
    FROM cells AS here JOIN cells AS near
      ON near.month_start = here.month_start
     AND abs(near.cell_x - here.cell_x) <= 1 AND abs(near.cell_y - here.cell_y) <= 1
    GROUP BY ALL
)
SELECT month_start, (row_number() OVER (PARTITION BY month_start ORDER BY score DESC, cell_x, cell_y))::INTEGER AS rank,
       cell_x, cell_y, n, score
FROM scored QUALIFY rank <= 20
"""

HOTSPOT_ZONES_SQL = f"""{_WITH_RECURSION},
cells AS (
    SELECT floor(coord_x / 500)::INTEGER AS cell_x, floor(coord_y / 500)::INTEGER AS cell_y, count(*) AS n
    FROM located GROUP BY ALL
),
dense AS (
    SELECT *, row_number() OVER (ORDER BY cell_x, cell_y) AS cell FROM cells
    QUALIFY n * count(*) OVER () >= 2 * sum(n) OVER ()
),
touching AS (
    SELECT here.cell, near.cell AS other FROM dense AS here JOIN dense AS near
      ON near.cell_x BETWEEN here.cell_x - 1 AND here.cell_x + 1 AND abs(near.cell_y - here.cell_y) <= 1
),
reached AS (
    SELECT * FROM touching
    UNION
    SELECT reached.cell, touching.other FROM reached JOIN touching ON touching.cell = reached.other
),
zoned AS (SELECT cell, min(other) AS first_cell FROM reached GROUP BY cell)
SELECT dense.cell_x, dense.cell_y, dense.n, head.cell_x AS zone_x, head.cell_y AS zone_y,
       count(*) OVER same_zone AS zone_cells, (sum(dense.n) OVER same_zone)::BIGINT AS zone_n
FROM dense JOIN zoned USING (cell) JOIN dense AS head ON head.cell = first_cell
WINDOW same_zone AS (PARTITION BY first_cell)
"""

REPEAT_LOCATIONS_SQL = f"""{WITH_INCIDENTS},
days AS (
    SELECT coord_x, coord_y, date, count(*) AS found,
           date - lag(date) OVER (PARTITION BY coord_x, coord_y ORDER BY date) AS gap
    FROM located WHERE date IS NOT NULL GROUP BY coord_x, coord_y, date
),
commonest AS (
    SELECT coord_x, coord_y, crime_description_id AS top_offence_id
    FROM located WHERE date IS NOT NULL AND crime_description_id IS NOT NULL
    GROUP BY coord_x, coord_y, crime_description_id
    QUALIFY row_number() OVER (PARTITION BY coord_x, coord_y ORDER BY count(*) DESC, crime_description_id) = 1
)
SELECT coord_x, coord_y, sum(found)::BIGINT AS n, count(*) AS n_days, min(date) AS first_day, max(date) AS last_day,
       count(*) FILTER (gap <= 30) AS n_quick_returns, top_offence_id
FROM days LEFT JOIN commonest USING (coord_x, coord_y) GROUP BY ALL HAVING count(*) >= 3
"""

NEAR_REPEAT_RATES_SQL = f"""{WITH_INCIDENTS},
points AS (
    SELECT description, date, coord_x::DOUBLE AS x, coord_y::DOUBLE AS y
    FROM located JOIN crime_description ON id = crime_description_id WHERE date IS NOT NULL AND description IS NOT NULL
),
shadows AS (SELECT description, date + gap::INTEGER AS date, x, y FROM points, range(1, 8) AS gaps(gap)),
judged AS (
    SELECT description, EXISTS (FROM shadows AS s WHERE s.description = p.description AND s.date = p.date
                                AND (s.x - p.x) ** 2 + (s.y - p.y) ** 2 <= 200 ** 2) AS near
    FROM points AS p
)
SELECT description, count(*) AS n, count(*) FILTER (near) AS n_near, n_near / n AS rate FROM judged GROUP BY description
"""
