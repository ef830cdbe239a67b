SELECT id, created_on, id_machine,
    epoch_us(TIMESTAMP '2021-09-01 00:10:00') - epoch_us(created_on) AS age_us
FROM readings
WHERE created_on >= TIMESTAMP '2021-09-01 00:09:50'
