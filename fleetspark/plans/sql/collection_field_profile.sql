SELECT source AS collection_name, field_name, kind AS json_type, count(*) AS docs,
    count(*) / any_value(size) AS doc_share
FROM fields JOIN (SELECT source, count(*) AS size FROM json_texts GROUP BY source) USING (source)
WHERE source <> 'device_export'
GROUP BY source, field_name, kind
