SELECT month_start, count(*) AS machines,
    if(month_start IS NULL, NULL, sum(count(*)) OVER (ORDER BY month_start NULLS LAST))::BIGINT
        AS fleet_size
FROM (
    SELECT CASE WHEN regexp_full_match(installed, '\d\d-[A-Za-z]{3}-\d{4}')
        THEN date_trunc('month', try_strptime(installed, '%d-%b-%Y'))::DATE
    END AS month_start
    FROM register
)
GROUP BY month_start
