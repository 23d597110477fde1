SELECT page_id, strlen(payload) AS payload_bytes, sha256(payload) AS payload_digest,
       if(strlen(payload) >= 100 AND page_id > original, 'revisit', 'response') AS record_type,
       if(record_type = 'revisit', original, NULL) AS refers_to, true AS intact
FROM (SELECT page_id, coalesce(html, '') AS payload, min(page_id) OVER (PARTITION BY payload) AS original FROM pages)
