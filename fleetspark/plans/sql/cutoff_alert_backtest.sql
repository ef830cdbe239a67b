-- uses: feed scoring
WITH marked AS (
    SELECT *, row_number() OVER series AS place,
        count(*) FILTER (cathode_voltage >= 260) OVER series = 0 AS early,
        early AND red AND NOT lag(red, 1, false) OVER series AS starts
    FROM scored WINDOW series AS (PARTITION BY id_machine ORDER BY received_at, reading_no)
), machines AS (
    SELECT id_machine, count(*) FILTER (starts) AS alerts,
        min(received_at) FILTER (NOT early) AS cutoff_at,
        max(received_at) FILTER (starts) AS last_start,
        arg_max(red, place) FILTER (early) AS ends_red
    FROM marked GROUP BY id_machine
)
SELECT id_machine, alerts, cutoff_at,
    CASE WHEN cutoff_at IS NULL THEN if(alerts > 0, 'unconfirmed', 'quiet')
        WHEN ends_red THEN 'warned' WHEN NOT ends_red THEN 'missed' ELSE 'unobserved'
    END AS outcome,
    if(outcome = 'warned', epoch_us(cutoff_at) - epoch_us(last_start), NULL) AS lead_us
FROM machines
