-- Current snapshot: the latest landing per (source, natural_key), ties broken by content.
SELECT source, natural_key, source_url, fetched_at, http_status, raw_html, payload_json, extraction_method, error
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY source, natural_key
        ORDER BY fetched_at DESC, raw_html DESC NULLS LAST, payload_json DESC NULLS LAST, error DESC NULLS LAST,
                 source_url DESC NULLS LAST, http_status DESC NULLS LAST, extraction_method DESC NULLS LAST) AS rn
    FROM raw_matches
) WHERE rn = 1
