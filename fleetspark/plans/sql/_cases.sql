WITH subjects AS (SELECT case_id AS id, id_machine, failure FROM labelled_cases),
subject_values AS MATERIALIZED (SELECT case_id AS id, feature, value FROM case_values)
