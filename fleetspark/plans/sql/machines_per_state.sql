SELECT row_number() OVER (ORDER BY count(*) DESC, state NULLS LAST) AS sort_position, state,
    count(*) AS machines, count(*) > 50 AS over_bound
FROM register
GROUP BY state
