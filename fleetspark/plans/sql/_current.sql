WITH subjects AS (FROM current_readings),
subject_values AS MATERIALIZED (SELECT id, view_name AS feature, value FROM reading_values)
