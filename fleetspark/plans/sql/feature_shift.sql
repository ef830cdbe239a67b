WITH tallies AS (
    SELECT feature, value, count_if(is_case) AS cases, count_if(NOT is_case) AS live
    FROM (
        SELECT feature, value, true AS is_case FROM case_values
        UNION ALL SELECT view_name, value, false FROM reading_values
    )
    GROUP BY feature, value
),
shares AS (
    SELECT *, sum(cases) OVER up_to / nullif(sum(cases) OVER whole, 0) AS case_share,
        sum(live) OVER up_to / nullif(sum(live) OVER whole, 0) AS live_share
    FROM tallies
    WINDOW whole AS (PARTITION BY feature), up_to AS (PARTITION BY feature ORDER BY value)
)
SELECT view_name AS feature,
    coalesce(sum(cases), 0)::BIGINT AS case_values, coalesce(sum(live), 0)::BIGINT AS live_values,
    sum(value * cases) / nullif(sum(cases), 0) AS case_mean,
    sum(value * live) / nullif(sum(live), 0) AS live_mean,
    max(abs(case_share - live_share)) AS largest_gap
FROM sensor_ranges LEFT JOIN shares ON shares.feature = view_name
GROUP BY view_name
