SELECT DISTINCT ON (kind, member_id)
    kind, member_id, member.zip_code_prefix,
    place.zip_code_prefix AS source_prefix, avg_latitude AS latitude, avg_longitude AS longitude
FROM located_members AS member
LEFT JOIN gold_dim_location AS place
    ON member.zip_code_prefix IS NOT NULL AND avg_latitude BETWEEN -35 AND 6 AND avg_longitude BETWEEN -75 AND -30
WHERE (member.latitude BETWEEN -35 AND 6 AND member.longitude BETWEEN -75 AND -30) IS NOT TRUE
ORDER BY kind, member_id, abs(place.zip_code_prefix - member.zip_code_prefix), place.zip_code_prefix
