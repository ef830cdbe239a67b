WITH bodies AS (FROM json_texts WHERE source = 'device_metrics'),
declared AS (
    SELECT sensor AS field_name FROM sensor_ranges UNION VALUES ('id_machine'), ('sampleperiod')
)
SELECT id, field_name, if(coalesce(kind, 'null') = 'null', 'missing', 'bad_type') AS problem
FROM (SELECT id, field_name FROM bodies, declared WHERE body IS NOT NULL)
LEFT JOIN reading_fields USING (id, field_name)
WHERE CASE field_name
    WHEN 'id_machine' THEN as_text IS NULL
    WHEN 'sampleperiod' THEN as_time IS NULL
    ELSE as_number IS NULL
END
UNION ALL
SELECT id, field_name, 'undeclared'
FROM reading_fields ANTI JOIN declared USING (field_name)
WHERE field_name <> '_id'
UNION ALL SELECT id, '', 'not_object' FROM bodies WHERE body IS NULL
