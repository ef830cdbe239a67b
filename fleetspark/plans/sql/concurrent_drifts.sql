SELECT id_machine, a.sensor AS sensor_a, a.first_reading_no AS first_reading_a,
    b.sensor AS sensor_b, b.first_reading_no AS first_reading_b,
    greatest(a.started_at, b.started_at) AS overlap_start,
    least(a.ended_at, b.ended_at) AS overlap_end
FROM episodes AS a JOIN episodes AS b USING (scope, id_machine)
WHERE scope = 'placed' AND a.sensor < b.sensor AND a.step_count >= 3 AND b.step_count >= 3
    AND overlap_start < overlap_end
