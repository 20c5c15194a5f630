SELECT zip_code_prefix, count(*) FILTER (kind = 'customer') AS customers, count(*) FILTER (kind = 'seller') AS sellers
FROM located_members
WHERE zip_code_prefix IS NOT NULL AND zip_code_prefix NOT IN (SELECT geolocation_zip_code_prefix FROM raw_geolocation)
GROUP BY zip_code_prefix
