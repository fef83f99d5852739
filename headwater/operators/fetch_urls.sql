-- The request path of every distinct non-NULL catalog key, the key percent-encoded as one path segment.
SELECT DISTINCT dam_id, '/dams/' || url_encode(dam_id) || '/resources/latest' AS path
FROM dams
WHERE dam_id IS NOT NULL
