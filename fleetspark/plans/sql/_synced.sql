WITH incoming AS (
    SELECT max(as_text) FILTER (field_name = 'id_machine') AS id_machine,
        max(as_text) FILTER (field_name = 'country') AS country,
        max(as_text) FILTER (field_name = 'state') AS state,
        max(as_text) FILTER (field_name = 'city') AS city,
        any_value(plain) FILTER (field_name = 'geometry') AS shape
    FROM newest_export
    GROUP BY id
),
synced_devices AS (
    SELECT id_machine, country, state, city,
        TRY_CAST(shape ->> '$.coordinates[0]' AS DOUBLE) AS lon,
        TRY_CAST(shape ->> '$.coordinates[1]' AS DOUBLE) AS lat
    FROM (FROM incoming QUALIFY count(*) OVER (PARTITION BY id_machine) = 1)
    WHERE (shape ->> '$.type') = 'Point' AND length(id_machine) <= 50
        AND regexp_full_match(
            (shape -> '$.coordinates')::VARCHAR, '\[[\d.eE+-]+(,[\d.eE+-]+){1,2}\]'
        )
        AND length(country) <= 100 AND length(state) <= 100 AND length(city) <= 100
)
