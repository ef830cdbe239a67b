SELECT * EXCLUDE (scope) FROM episodes WHERE scope = 'placed'
