SELECT
    product_category,
    count(*) AS items,
    if(var_pop(delivery_days) > 0, regr_slope(review_score, delivery_days), NULL) AS points_per_day,
    if(var_pop(delivery_days) > 0, regr_intercept(review_score, delivery_days), NULL) AS score_at_zero_days,
    if(var_pop(delivery_days) > 0 AND var_pop(review_score) > 0, corr(review_score, delivery_days), NULL) AS correlation
FROM sold_items
WHERE review_score BETWEEN 1 AND 5 AND delivery_days >= 0
GROUP BY product_category
