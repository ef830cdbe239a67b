SELECT partition_end, count(*) AS readings, count(DISTINCT id_machine) AS machines,
    first(id ORDER BY place) AS first_id, first(id_machine ORDER BY place) AS first_machine,
    last(id ORDER BY place) AS last_id, last(id_machine ORDER BY place) AS last_machine
FROM (
    SELECT *, row_number() OVER (ORDER BY created_on DESC, id_machine NULLS LAST, id) AS place
    FROM readings JOIN arrivals USING (id, created_on)
)
GROUP BY partition_end
