SELECT sensor, direction, count(*) AS episodes, count(DISTINCT id_machine) AS machines,
    avg(step_count) AS mean_steps, max(step_count) AS max_steps,
    sum(total_change) / sum(step_count) AS change_per_step
FROM episodes
WHERE scope = 'placed' AND step_count >= 3
GROUP BY sensor, direction
