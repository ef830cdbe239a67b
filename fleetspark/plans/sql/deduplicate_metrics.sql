SELECT id, id_machine, sampleperiod, first(id) OVER copies AS kept_id
FROM readings
WHERE id_machine IS NOT NULL AND sampleperiod IS NOT NULL
WINDOW copies AS (
    PARTITION BY id_machine, sampleperiod,
        cast_bar_temperature, solube_oil_temperature, casting_water_temprature,
        flue_gas_temperature, iron_fe, mill_rpm, cathode_voltage, casting_rate, silicon_si,
        ambient_temperature, lube_oil_temperature, cast_wheel_speed
    ORDER BY created_on, id
)
QUALIFY id <> kept_id
