-- Manifest entries with a URL as (key, URL) work items.
SELECT manifest_name, entry_no, CASE WHEN slug IS NULL OR slug = '' THEN url ELSE slug END AS natural_key, url
FROM match_manifest WHERE url IS NOT NULL AND url <> ''
