SELECT
    geolocation_zip_code_prefix AS prefix,
    trim(replace(translate(lower(geolocation_city), 'áàâãäéèêëíìîïóòôõöúùûüçñ', 'aaaaaeeeeiiiiooooouuuucn'), '-',
        ' '), ' ')
        AS city,
    trim(upper(geolocation_state), ' ') AS state,
    geolocation_lat AS lat,
    geolocation_lng AS lng
FROM raw_geolocation
