-- Landing outcomes per source over every logged fetch.
SELECT source, outcome, count(*) AS n_rows, count(DISTINCT natural_key) AS n_keys,
       min(fetched_at) AS first_fetched_at, max(fetched_at) AS last_fetched_at
FROM (
    SELECT source, natural_key, fetched_at,
           CASE WHEN http_status IS NULL THEN 'network_error'
                WHEN http_status <> 200 THEN 'http_' || CAST(http_status AS VARCHAR)
                WHEN payload_json IS NULL THEN 'no_json'
                WHEN extraction_method = 'other_json_scripts' THEN 'other_json_only'
                WHEN extraction_method = 'next_data' THEN 'ok' END AS outcome
    FROM raw_matches)
GROUP BY source, outcome
