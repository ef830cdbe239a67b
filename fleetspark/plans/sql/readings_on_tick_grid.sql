WITH placed AS (
    SELECT reading_no, id_machine, time_bucket(INTERVAL 10 SECOND, sampleperiod) AS own_tick
    FROM first_deliveries WHERE id_machine IS NOT NULL AND sampleperiod IS NOT NULL
), in_lookback AS (
    SELECT *, own_tick + age * INTERVAL 10 SECOND AS tick_start FROM placed, range(6) AS ages(age)
    QUALIFY tick_start <= max(own_tick) OVER (PARTITION BY id_machine)
), grid AS (
    SELECT id_machine, tick_start, count(*) FILTER (age = 0) AS readings
    FROM in_lookback GROUP BY id_machine, tick_start
), newest AS (
    FROM in_lookback JOIN feed_values USING (reading_no, id_machine)
    QUALIFY row_number() OVER (
        PARTITION BY id_machine, tick_start, sensor ORDER BY sampleperiod DESC, reading_no DESC
    ) = 1
)
SELECT id_machine, tick_start, readings, (count(*) FILTER (age > 0))::INTEGER AS carried,
    any_value(value) FILTER (view_name = 'cast_bar_temperature') AS cast_bar_temperature,
    any_value(value) FILTER (view_name = 'solube_oil_temperature') AS solube_oil_temperature,
    any_value(value) FILTER (view_name = 'casting_water_temprature') AS casting_water_temprature,
    any_value(value) FILTER (view_name = 'flue_gas_temperature') AS flue_gas_temperature,
    any_value(value) FILTER (view_name = 'iron_fe') AS iron_fe,
    any_value(value) FILTER (view_name = 'mill_rpm') AS mill_rpm,
    any_value(value) FILTER (view_name = 'cathode_voltage') AS cathode_voltage,
    any_value(value) FILTER (view_name = 'casting_rate') AS casting_rate,
    any_value(value) FILTER (view_name = 'silicon_si') AS silicon_si,
    any_value(value) FILTER (view_name = 'ambient_temperature') AS ambient_temperature,
    any_value(value) FILTER (view_name = 'lube_oil_temperature') AS lube_oil_temperature,
    any_value(value) FILTER (view_name = 'cast_wheel_speed') AS cast_wheel_speed
FROM grid LEFT JOIN newest USING (id_machine, tick_start)
GROUP BY id_machine, tick_start, readings
