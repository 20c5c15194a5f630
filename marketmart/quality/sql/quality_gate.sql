SELECT
    count(*) = 0 AS passed,
    count(*)::INT AS failed_checks,
    format(
        'Data Quality Check FAILED. {} critical check(s) failed: {}',
        count(*),
        string_agg(format('{} ({})', check_name, result_count::BIGINT), ', ' ORDER BY check_name)
    ) AS message
FROM quality_report
WHERE is_critical = 1
