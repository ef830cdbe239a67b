WITH RECURSIVE
-- Every JSON text of the input tables; body is null unless the text is one whole object.
json_texts AS NOT MATERIALIZED (
    SELECT *, CASE WHEN json_valid(raw) AND regexp_matches(raw, '^\s*[{]') THEN raw END AS body
    FROM (
        SELECT 'devices' AS source, id, json_document AS raw FROM devices
        UNION ALL SELECT 'device_metrics', id, json_document FROM device_metrics
        UNION ALL SELECT 'device_export', line_no::VARCHAR, line_text FROM device_export
    )
),
-- One row per top-level member, read as each of the field types.
fields AS NOT MATERIALIZED (
    SELECT source, id, field_name, value,
        CASE json_type(value)
            WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null'
            WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' ELSE 'number'
        END AS kind,
        CASE WHEN kind IN ('string', 'number', 'boolean') THEN value ->> '$' END AS as_text,
        CASE WHEN regexp_full_match(as_text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
            AND isfinite(TRY_CAST(as_text AS DOUBLE)) THEN TRY_CAST(as_text AS DOUBLE)
        END AS as_number,
        CASE WHEN regexp_full_match(as_text, '[\d-]{10}T[\d:]{8}(\.\d+)?(Z|[+-]\d\d:\d\d)')
            THEN TRY_CAST(as_text AS TIMESTAMPTZ) AT TIME ZONE 'UTC'
        END AS as_time
    FROM (
        SELECT source, id, field_name,
            body -> ('/' || replace(replace(field_name, '~', '~0'), '/', '~1')) AS value
        FROM (SELECT source, id, body, unnest(json_keys(body)) AS field_name FROM json_texts)
    )
),
device_fields AS (
    SELECT id,
        max(as_text) FILTER (field_name = '_id') AS object_id,
        max(as_text) FILTER (field_name = 'id_machine') AS id_machine,
        max(as_text) FILTER (field_name = 'country') AS country,
        max(as_text) FILTER (field_name = 'state') AS state,
        max(as_text) FILTER (field_name = 'city') AS city,
        max(as_text) FILTER (field_name = 'installed') AS installed,
        max(as_text) FILTER (field_name = 'serviced') AS serviced,
        any_value(value) FILTER (field_name = 'geometry') AS shape
    FROM devices LEFT JOIN (FROM fields WHERE source = 'devices') USING (id)
    GROUP BY id
),
register AS (
    SELECT *,
        (shape ->> '$.type') = 'Point' AND regexp_full_match(
            (shape -> '$.coordinates')::VARCHAR, '\[[\d.eE+-]+(,[\d.eE+-]+){1,2}\]'
        ) AS is_point,
        CASE WHEN is_point THEN (shape ->> '$.coordinates[0]')::DOUBLE END AS lon,
        CASE WHEN is_point THEN (shape ->> '$.coordinates[1]')::DOUBLE END AS lat,
        count(*) OVER (PARTITION BY id_machine) AS registrations
    FROM device_fields
),
valid_devices AS (
    SELECT id_machine, country, state, city, lon, lat
    FROM register
    WHERE is_point AND registrations = 1 AND length(id_machine) <= 50
        AND length(country) <= 100 AND length(state) <= 100 AND length(city) <= 100
),
-- The members of export lines with wrappers replaced, and the lines that have a string id.
export_fields AS (
    SELECT id::BIGINT AS line_no, field_name,
        CASE WHEN len(json_keys(value)) = 1
            AND json_type(coalesce(value -> '/$oid', value -> '/$date')) = 'VARCHAR'
            THEN coalesce(value -> '/$oid', value -> '/$date') ELSE value
        END AS plain,
        CASE WHEN json_type(plain) NOT IN ('OBJECT', 'ARRAY') THEN plain ->> '$' END AS as_text
    FROM fields WHERE source = 'device_export'
),
usable_lines AS (
    SELECT line_no, as_text AS id
    FROM export_fields WHERE field_name = '_id' AND json_type(plain) = 'VARCHAR'
),
newest_export AS (
    SELECT id, field_name, plain, as_text
    FROM (SELECT id, max(line_no) AS line_no FROM usable_lines GROUP BY id)
    JOIN export_fields USING (line_no)
),
-- Two values are equal if they have the same nodes at the same paths.
export_nodes AS (
    SELECT side, member.id, field_name, any_value(as_text) AS as_text,
        list_sort(list((node.fullkey, CASE
            WHEN node.type IN ('OBJECT', 'ARRAY', 'NULL') THEN node.type
            WHEN node.type IN ('VARCHAR', 'BOOLEAN') THEN node.value::VARCHAR
            ELSE node.value::DOUBLE::VARCHAR
        END))) AS nodes
    FROM (
        SELECT 'old' AS side, id, field_name, value, as_text FROM fields WHERE source = 'devices'
        UNION ALL SELECT 'new', * FROM newest_export
    ) AS member, json_tree(member.value) AS node
    GROUP BY ALL
),
export_differences AS (
    SELECT id, field_name,
        CASE WHEN a.side IS NULL THEN 'added' WHEN b.side IS NULL THEN 'removed' ELSE 'changed' END
            AS difference,
        a.as_text AS old_text, b.as_text AS new_text
    FROM (FROM export_nodes WHERE side = 'old') AS a
    FULL JOIN (FROM export_nodes WHERE side = 'new') AS b USING (id, field_name)
    WHERE a.nodes IS DISTINCT FROM b.nodes
),
arrivals AS (
    SELECT id, arrived AS created_on, strlen(json_document) AS bytes,
        time_bucket(INTERVAL 10 SECOND, arrived) AS tick_start,
        date_trunc('minute', arrived) AS minute_start,
        greatest(minute_start + INTERVAL 1 MINUTE, TIMESTAMP '2021-09-01') AS partition_end
    FROM (SELECT *, created_on AT TIME ZONE 'UTC' AS arrived FROM device_metrics)
),
reading_fields AS (FROM fields WHERE source = 'device_metrics'),
readings AS (
    SELECT id, created_on,
        max(as_text) FILTER (field_name = 'id_machine') AS id_machine,
        max(as_time) FILTER (field_name = 'sampleperiod') AS sampleperiod,
        max(as_number) FILTER (field_name = 'cast_bar_temperature') AS cast_bar_temperature,
        max(as_number) FILTER (field_name = 'solube_oil_temperature') AS solube_oil_temperature,
        max(as_number) FILTER (field_name = 'casting_water_temprature') AS casting_water_temprature,
        max(as_number) FILTER (field_name = 'flue_gaz_temperature') AS flue_gas_temperature,
        max(as_number) FILTER (field_name = 'iron_fe') AS iron_fe,
        max(as_number) FILTER (field_name = 'mill_rpm') AS mill_rpm,
        max(as_number) FILTER (field_name = 'cathode_voltage') AS cathode_voltage,
        max(as_number) FILTER (field_name = 'casting_rate') AS casting_rate,
        max(as_number) FILTER (field_name = 'silicon_si') AS silicon_si,
        max(as_number) FILTER (field_name = 'ambient_temperature') AS ambient_temperature,
        max(as_number) FILTER (field_name = 'lube_oil_temperature') AS lube_oil_temperature,
        max(as_number) FILTER (field_name = 'cast_wheel_speed') AS cast_wheel_speed
    FROM arrivals LEFT JOIN reading_fields USING (id)
    GROUP BY id, created_on
),
reading_values AS (
    SELECT id, created_on, id_machine, as_number AS value, sensor_ranges.*
    FROM readings JOIN reading_fields USING (id) JOIN sensor_ranges ON sensor = field_name
    WHERE as_number IS NOT NULL
),
current_readings AS (
    FROM readings
    WHERE created_on >= TIMESTAMP '2021-09-01 00:09:50' AND id_machine IS NOT NULL
    QUALIFY created_on = max(created_on) OVER (PARTITION BY id_machine)
),
first_deliveries AS (
    SELECT reading_no, received_at AT TIME ZONE 'UTC' AS received_at, id_machine,
        sampleperiod AT TIME ZONE 'UTC' AS sampleperiod,
        if(isfinite(cast_bar_temperature), cast_bar_temperature, NULL) AS cast_bar_temperature,
        if(isfinite(solube_oil_temperature), solube_oil_temperature, NULL)
            AS solube_oil_temperature,
        if(isfinite(casting_water_temprature), casting_water_temprature, NULL)
            AS casting_water_temprature,
        if(isfinite(flue_gaz_temperature), flue_gaz_temperature, NULL) AS flue_gaz_temperature,
        if(isfinite(iron_fe), iron_fe, NULL) AS iron_fe,
        if(isfinite(mill_rpm), mill_rpm, NULL) AS mill_rpm,
        if(isfinite(cathode_voltage), cathode_voltage, NULL) AS cathode_voltage,
        if(isfinite(casting_rate), casting_rate, NULL) AS casting_rate,
        if(isfinite(silicon_si), silicon_si, NULL) AS silicon_si,
        if(isfinite(ambient_temperature), ambient_temperature, NULL) AS ambient_temperature,
        if(isfinite(lube_oil_temperature), lube_oil_temperature, NULL) AS lube_oil_temperature,
        if(isfinite(cast_wheel_speed), cast_wheel_speed, NULL) AS cast_wheel_speed
    FROM sensor_feed
    QUALIFY row_number() OVER (PARTITION BY reading_no ORDER BY sensor_feed.received_at) = 1
),
feed_values AS (
    SELECT *, id_machine IS NOT NULL AND sampleperiod IS NOT NULL AS placed,
        placed AND abs(epoch_us(received_at) - epoch_us(sampleperiod)) <= 60000000 AS timely
    FROM (
        UNPIVOT first_deliveries
        ON COLUMNS(* EXCLUDE (reading_no, received_at, id_machine, sampleperiod))
        INTO NAME sensor VALUE value
    ) JOIN sensor_ranges USING (sensor)
),
-- Runs of steps in one direction, once over all placed values and once over the timely ones.
feed_steps AS (
    SELECT *, sign(value - lag(value) OVER series) AS way, lag(value) OVER series AS from_value,
        lag(reading_no) OVER series AS from_no, lag(sampleperiod) OVER series AS from_time,
        row_number() OVER series AS place
    FROM (
        SELECT 'placed' AS scope, * FROM feed_values WHERE drifts AND placed
        UNION ALL SELECT 'timely', * FROM feed_values WHERE drifts AND timely
    )
    WINDOW series AS (PARTITION BY scope, id_machine, sensor ORDER BY sampleperiod, reading_no)
),
episodes AS (
    SELECT scope, id_machine, sensor, arg_min(from_no, place) AS first_reading_no,
        min(from_time) AS started_at, max(sampleperiod) AS ended_at,
        if(way > 0, 'up', 'down') AS direction, count(*) AS step_count,
        arg_max(value, place) - arg_min(from_value, place) AS total_change
    FROM (
        SELECT *, place - row_number() OVER (
            PARTITION BY scope, id_machine, sensor, way ORDER BY place
        ) AS island
        FROM feed_steps WHERE way <> 0
    )
    GROUP BY scope, id_machine, sensor, way, island
),
valid_log AS (
    SELECT * REPLACE (logged_at AT TIME ZONE 'UTC' AS logged_at)
    FROM load_statistics
    WHERE origin <> '' AND total IS NOT NULL
        AND docs_per_second IS NOT NULL AND mega_bytes_per_second IS NOT NULL
),
last_entry AS (
    SELECT coalesce(max(total), 0) AS total, max(logged_at) AS logged_at
    FROM (FROM valid_log ORDER BY logged_at DESC NULLS LAST, total DESC LIMIT 1)
),
labelled_cases AS (FROM failure_cases WHERE failure IN (0, 1)),
case_values AS (
    FROM (
        UNPIVOT labelled_cases
        ON COLUMNS(* EXCLUDE (case_id, id_machine, observed_at, failure))
        INTO NAME feature VALUE value
    ) WHERE isfinite(value)
)
