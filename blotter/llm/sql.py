"""Reference queries for corpus reports expressible in plain DuckDB SQL, enumerating all phrases, zero cells and rules."""

import string


def _ascii_lower(expr: str) -> str:
    return f"translate({expr}, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"


COLLOCATIONS_SQL = rf"""
WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang, unnest(regexp_split_to_array({_ascii_lower("text")}, '[.,;:!?\x0A-\x0D]')) AS piece
    FROM documents
),
split AS (SELECT row_number() OVER () AS number, lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words FROM pieces),
placed AS (SELECT number, lang, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split),
extended AS (
    SELECT lang, word, word || ' ' || lead(word, 1) OVER piece AS two, two || ' ' || lead(word, 2) OVER piece AS three,
           three || ' ' || lead(word, 3) OVER piece AS four
    FROM placed WINDOW piece AS (PARTITION BY number ORDER BY place)
),
occurrences AS (SELECT lang, unnest([1, 2, 3, 4]) AS size, unnest([word, two, three, four]) AS phrase FROM extended),
totals AS (SELECT lang, count(*) AS n FROM occurrences WHERE size = 1 GROUP BY lang),
frequent AS (
    SELECT lang, size, phrase, string_split(phrase, ' ') AS words, count(*) AS a
    FROM occurrences WHERE phrase IS NOT NULL GROUP BY lang, size, phrase HAVING a >= 30
),
spans AS MATERIALIZED (
    SELECT lang, phrase, size, a, first, last, array_to_string(words[first:last], ' ') AS part
    FROM frequent, range(1, 5) AS firsts(first), range(1, 5) AS lasts(last)
    WHERE first <= last AND last <= size AND last - first + 1 < size
),
cuts AS MATERIALIZED (
    SELECT lang, phrase, a, if(first = 1, last, first - 1) AS cut,
           max(n_part) FILTER (first = 1) AS l, max(n_part) FILTER (first > 1) AS r
    FROM spans JOIN (SELECT lang, phrase AS part, a AS n_part FROM frequent) USING (lang, part)
    WHERE first = 1 OR last = size GROUP BY ALL
),
weakest AS (
    SELECT *, (2000000 * a::HUGEINT // (l + r))::BIGINT AS score
    FROM cuts QUALIFY row_number() OVER (PARTITION BY lang, phrase ORDER BY score, cut) = 1
),
longer AS (SELECT lang, part AS phrase, max(a) AS n_longer FROM spans GROUP BY lang, part)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
       phrase, a, l, r, n, score, cut
FROM weakest LEFT JOIN longer USING (lang, phrase) JOIN totals USING (lang)
WHERE 100 * coalesce(n_longer, 0) < 80 * a QUALIFY rank <= 2000
"""

SOURCE_DIVERGENCE_SQL = rf"""
WITH docs AS (
    SELECT row_number() OVER () AS number, coalesce(lang, '') AS lang, coalesce(source, '') AS source, text
    FROM documents
),
words AS (
    SELECT number, lang, source,
           unnest(regexp_extract_all({_ascii_lower("text")}, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM docs
),
kept AS (SELECT lang, term, count(*) AS n FROM words GROUP BY lang, term HAVING count(DISTINCT number) >= 3),
languages AS (
    SELECT lang, term, 1 + 1000000000 * (n + 1)::HUGEINT // sum(n + 1) OVER (PARTITION BY lang) AS q FROM kept
),
sources AS (SELECT DISTINCT lang, source FROM docs),
counts AS (SELECT lang, source, term, count(*) AS found FROM words GROUP BY ALL),
dense AS (
    SELECT lang, source, term, q, coalesce(found, 0) AS n,
           1 + 1000000000 * (n + 1)::HUGEINT // sum(n + 1) OVER (PARTITION BY lang, source) AS p
    FROM sources JOIN languages USING (lang) LEFT JOIN counts USING (lang, source, term)
),
shares AS (
    SELECT lang, one.source, other.source AS item, (one.p - other.p) * (one.p - other.p) // other.p AS share
    FROM dense AS one JOIN dense AS other USING (lang, term)
    UNION ALL
    SELECT lang, one.source, other.source, 0 FROM sources AS one JOIN sources AS other USING (lang)
),
items AS (
    SELECT lang, source, 'pair' AS part, item, sum(share)::BIGINT AS value FROM shares WHERE item <> source GROUP BY ALL
    UNION ALL
    SELECT lang, source, 'term', term, ((p - q) * (p - q) // q)::BIGINT FROM dense WHERE n > 0 AND p > q
)
SELECT *, (row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item))::INTEGER AS rank
FROM items QUALIFY part = 'pair' OR rank <= 200
"""

# The verdict is null when no site rule matches; those pages fall back to pattern rules.
SITE_VERDICTS_SQL = f"""
WITH addresses AS (
    SELECT row_number() OVER () AS number, page_id,
           {_ascii_lower("coalesce(regexp_extract(url, '://([^/?#]*)', 1), '')")} AS host,
           coalesce(regexp_extract(url, '://[^/?#]*([^?#]*)', 1), '') AS path
    FROM pages
),
sites(verdict, site, start) AS (
    VALUES ('block', 'net', '/'), ('allow', 'example.net', '/en/'),
           ('block', 'example.com', '/de/'), ('allow', 'org', '/fr/')
)
SELECT page_id, host, path, site || start AS rule, verdict
FROM addresses LEFT JOIN sites ON ends_with('.' || host, '.' || site) AND starts_with(path, start)
QUALIFY row_number() OVER (PARTITION BY number ORDER BY length(rule) DESC) = 1
"""
