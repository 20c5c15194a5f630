WITH typed AS (
    SELECT table_name, column_name,
        CASE
            WHEN inferred_type = 'timestamp' THEN 'timestamp_ntz'
            WHEN inferred_type != 'integer' THEN inferred_type
            WHEN count(TRY_CAST(text AS INTEGER)) = count(text) THEN 'int'
            WHEN count(TRY_CAST(text AS BIGINT)) = count(text) THEN 'bigint'
            WHEN max(length(ltrim(text, '+-0'))) <= 38 THEN 'decimal(38,0)'
            ELSE 'string'
        END AS stored_type
    FROM exported_fields
    JOIN bronze_infer_types USING (table_name, column_name)
    GROUP BY table_name, column_name, inferred_type
)
SELECT
    table_name,
    column_name,
    stored_type,
    count(*) AS row_count,
    count(*) - count(text) AS null_count,
    if(stored_type = 'string', coalesce(sum(length(text)), 0), NULL)::BIGINT AS text_length,
    sum(if(stored_type IN ('string', 'timestamp_ntz'), NULL, text)::DOUBLE) AS number_sum,
    max(if(stored_type = 'timestamp_ntz', text, NULL)::TIMESTAMP) AS latest_time
FROM exported_fields
JOIN typed USING (table_name, column_name)
GROUP BY table_name, column_name, stored_type
