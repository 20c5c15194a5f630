WITH RECURSIVE spellings AS (
    SELECT prefix, state, city, count(*) AS points
    FROM normalized_points
    WHERE city IS NOT NULL AND state IS NOT NULL
    GROUP BY ALL
), links AS (
    -- DuckDB's levenshtein counts bytes, so the three kinds of edit are tried at every position instead.
    SELECT DISTINCT state, a.city AS city, b.city AS other
    FROM spellings AS a JOIN spellings AS b USING (prefix, state)
    WHERE list_bool_or([
        left(a.city, i) = left(b.city, i) AND (
            substr(a.city, i + 2) IN (substr(b.city, i + 2), substr(b.city, i + 1))
            OR substr(a.city, i + 1) = substr(b.city, i + 2)
        )
        FOR i IN range(length(a.city) + 1)
    ])
), reachable (state, city, other) AS (
    SELECT state, city, city FROM spellings
    UNION
    SELECT reachable.state, reachable.city, links.other
    FROM reachable JOIN links ON links.state = reachable.state AND links.city = reachable.other
), sizes AS (
    SELECT state, city AS other, sum(points)::BIGINT AS points FROM spellings GROUP BY state, city
)
SELECT
    state, city,
    max(points) FILTER (other = city) AS raw_rows,
    first(other ORDER BY points DESC, other) AS canonical_city,
    count(*) AS cluster_spellings
FROM reachable JOIN sizes USING (state, other)
GROUP BY state, city
