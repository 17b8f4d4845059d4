-- Manifest entries without a URL.
SELECT manifest_name, entry_no, slug, 'missing url' AS reason FROM match_manifest WHERE url IS NULL OR url = ''
