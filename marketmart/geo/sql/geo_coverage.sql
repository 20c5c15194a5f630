SELECT
    kind,
    count(*) AS members,
    count(*) - count(latitude + longitude) AS unmapped,
    unmapped / members AS unmapped_share,
    count(*) - count(zip_code_prefix) AS no_prefix,
    count(zip_code_prefix) - count(location_key) AS unknown_prefix,
    count(location_key) - count(latitude + longitude) AS no_coordinates,
    count(DISTINCT zip_code_prefix) FILTER (location_key IS NULL) AS missing_prefixes
FROM located_members LEFT JOIN gold_dim_location USING (zip_code_prefix)
GROUP BY kind
