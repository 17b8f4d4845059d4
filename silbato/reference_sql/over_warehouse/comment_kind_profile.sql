-- Commentary feed profile per season and kind.
review_breakdown AS (
    SELECT m.referee_id, m.season_id, v.subject, count(*) FILTER (WHERE v.outcome = 'modifica') AS overturned,
           count(*) FILTER (WHERE v.outcome = 'confirma') AS upheld
    FROM reviews v JOIN matches m USING (match_id) WHERE m.referee_id IS NOT NULL
    GROUP BY m.referee_id, m.season_id, v.subject
)
SELECT h.season_code, c.kind_id, count(*) AS n_comments,
       count(*) FILTER (WHERE regexp_matches(c.content, '\([^)]+\)')) AS n_with_mention,
       CAST(max(length(c.content)) AS INTEGER) AS max_length
FROM comments c JOIN header h USING (natural_key) GROUP BY ALL
