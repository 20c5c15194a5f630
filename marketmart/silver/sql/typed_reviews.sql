SELECT * REPLACE (
    if(regexp_full_match(review_creation_date, '\d{4}-\d\d-\d\d( \d\d:\d\d:\d\d)?'),
       try_strptime(review_creation_date, ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d']), NULL) AS review_creation_date,
    if(regexp_full_match(review_answer_timestamp, '\d{4}-\d\d-\d\d( \d\d:\d\d:\d\d)?'),
       try_strptime(review_answer_timestamp, ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d']), NULL) AS review_answer_timestamp
)
FROM raw_reviews
