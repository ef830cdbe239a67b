SELECT (row_number() OVER (ORDER BY count(*) DESC, state NULLS LAST))::INTEGER AS sort_position,
    json_object('state', state, 'machinesDeployed', count(*))::VARCHAR AS state_object,
    '[' || state_object || ']' AS state_array
FROM register
GROUP BY state
HAVING count(*) > 50
QUALIFY sort_position <= 3
