-- uses: history scoring
WITH reports AS (
    SELECT id_machine, epoch_us(created_on) - epoch_us(TIMESTAMP '2021-09-01') AS made,
        bool_or(red) AS is_red
    FROM scored WHERE id_machine IS NOT NULL
    GROUP BY ALL
),
spells AS (
    SELECT id_machine, is_red,
        greatest(least(made + 10000000, lead(made) OVER series, 600000000) - greatest(made, 0), 0)
            AS held,
        is_red AND NOT lag(is_red) OVER series AND made BETWEEN 0 AND 599999999 AS is_onset
    FROM reports
    WINDOW series AS (PARTITION BY id_machine ORDER BY made)
    UNION ALL SELECT id_machine, false, 0, false FROM register WHERE id_machine IS NOT NULL
)
SELECT id_machine, sum(if(is_red, 0, held))::BIGINT AS green_us,
    sum(if(is_red, held, 0))::BIGINT AS red_us, 600000000 - green_us - red_us AS silent_us,
    count(*) FILTER (is_onset) AS onsets, green_us / 600000000 AS availability,
    green_us / 1000000 / nullif(onsets, 0) AS green_seconds_per_onset
FROM spells
GROUP BY id_machine
