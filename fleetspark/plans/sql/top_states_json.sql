SELECT '[' || string_agg(entry, ',' ORDER BY place) || ']' AS states_json
FROM (
    SELECT row_number() OVER (ORDER BY machines DESC, state NULLS LAST) AS place,
        to_json({state: state, machinesDeployed: machines})::VARCHAR AS entry
    FROM (SELECT state, count(*) AS machines FROM register GROUP BY state)
    WHERE machines > 50
)
WHERE place <= 3
