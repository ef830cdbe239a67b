SELECT * EXCLUDE (scope) FROM episodes WHERE scope = 'timely' AND step_count >= 3
