WITH inspections AS (
    SELECT id_machine, epoch_us(observed_at) AS seen, max(failure) AS failed
    FROM labelled_cases WHERE id_machine IS NOT NULL AND observed_at IS NOT NULL GROUP BY ALL
), spells AS (
    SELECT (max(seen) - min(seen)) // 86400000000 AS spell_days, max(failed) AS ended
    FROM (
        SELECT *, sum(failed) OVER (PARTITION BY id_machine ORDER BY seen) - failed AS spell
        FROM inspections
    )
    GROUP BY id_machine, spell HAVING min(failed) = 0
), days AS (
    SELECT spell_days, (sum(count(*)) OVER (ORDER BY spell_days DESC))::BIGINT AS at_risk,
        count(*) FILTER (ended = 1) AS failures, count(*) FILTER (ended = 0) AS censored
    FROM spells GROUP BY spell_days
)
SELECT *, product(1 - failures / at_risk) OVER (ORDER BY spell_days) AS survival FROM days
