WITH subjects AS (SELECT reading_no AS id, * FROM first_deliveries WHERE id_machine IS NOT NULL),
subject_values AS MATERIALIZED (SELECT reading_no AS id, view_name AS feature, value FROM feed_values)
