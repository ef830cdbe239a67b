SELECT id, 'origin' AS field_name, 'Origin is required' AS message
FROM load_statistics WHERE coalesce(origin, '') = ''
UNION ALL SELECT id, 'total', 'Total number of documents is required'
FROM load_statistics WHERE total IS NULL
UNION ALL SELECT id, 'docs_per_second', 'Number of documents loaded per second is required'
FROM load_statistics WHERE docs_per_second IS NULL
UNION ALL SELECT id, 'mega_bytes_per_second',
    'Mega Bytes of documents loaded per second is required'
FROM load_statistics WHERE mega_bytes_per_second IS NULL
