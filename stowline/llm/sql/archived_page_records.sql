-- Each page's record: a revisit if a page with a larger id has the same payload of 1000 bytes or more.
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha1(coalesce(html, '')) AS payload_digest,
           max(page_id) OVER (PARTITION BY coalesce(html, '')) AS latest
    FROM pages
)
SELECT page_id, payload_bytes, payload_digest,
       if(payload_bytes >= 1000 AND page_id < latest, 'revisit', 'response') AS record_type,
       if(payload_bytes >= 1000 AND page_id < latest, latest, NULL) AS refers_to
FROM payloads
