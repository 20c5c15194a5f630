SELECT
    table_name,
    column_name,
    count(*) AS row_count,
    count(*) - count(text) AS null_count,
    if(type = 'VARCHAR', coalesce(sum(length(text)), 0), NULL)::BIGINT AS text_length,
    sum(if(type = 'VARCHAR', NULL, text)::DOUBLE) AS number_sum
FROM exported_fields
GROUP BY table_name, column_name, type
