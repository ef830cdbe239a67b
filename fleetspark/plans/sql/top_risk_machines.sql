-- uses: current scoring
SELECT id_machine, country, state, city, p AS failure_probability,
    (row_number() OVER (PARTITION BY country, state ORDER BY p DESC, id_machine))::INTEGER
        AS risk_rank
FROM valid_devices JOIN (SELECT id_machine, max(p) AS p FROM scored GROUP BY ALL) USING (id_machine)
WHERE p > 0.5
QUALIFY risk_rank <= 3
