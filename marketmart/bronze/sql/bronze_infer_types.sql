WITH judged AS (
    SELECT *,
        regexp_full_match(text, '[+-]?\d+') AS is_integer,
        regexp_full_match(text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AS is_double,
        regexp_full_match(text, '\d{4}-\d\d-\d\d( \d\d:\d\d:\d\d)?')
            AND try_strptime(text, ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d']) IS NOT NULL AS is_time
    FROM exported_fields
)
SELECT
    table_name,
    column_name,
    CASE
        WHEN bool_and(is_integer) THEN 'integer'
        WHEN bool_and(is_double) THEN 'double'
        WHEN bool_and(is_time) FILTER (text IS NOT NULL) THEN 'timestamp'
        ELSE 'string'
    END AS inferred_type,
    count(*) - count(text) AS empty_values,
    if(regexp_matches(column_name, '_(date|timestamp|at)$'), count(text) FILTER (NOT is_time), NULL) AS unreadable_times
FROM judged
GROUP BY table_name, column_name
