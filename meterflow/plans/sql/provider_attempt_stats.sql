WITH a AS (SELECT unnest(attempts) AS a FROM assistant_requests)
SELECT a.attempt AS attempt, a.status AS status, count(*) AS attempts,
  count(*) FILTER (WHERE coalesce((a.status BETWEEN 200 AND 299 AND CASE WHEN json_valid(a.body) THEN json_type(a.body, '$.choices[0].message.content') = 'VARCHAR' AND json_extract_string(a.body, '$.choices[0].message.content') <> '' ELSE false END), false)) AS usable, avg(a.latency_ms::DOUBLE) AS mean_latency_ms
FROM a GROUP BY ALL
