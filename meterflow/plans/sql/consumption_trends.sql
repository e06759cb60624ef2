WITH m AS (
  SELECT user_id, tenant_id, strftime(bill_date, '%Y-%m') AS ym, year(bill_date) * 12 + month(bill_date) - 1 AS mi,
    coalesce(sum(units), 0)::DECIMAL(22,2) AS units
  FROM bills GROUP BY ALL)
SELECT a.user_id, a.tenant_id, a.ym, a.units, (a.units - p.units)::DECIMAL(22,2) AS change,
  (SELECT avg(w.units::DOUBLE) FROM m w WHERE w.user_id = a.user_id AND w.tenant_id = a.tenant_id AND w.mi BETWEEN a.mi - 2 AND a.mi) AS avg_3m
FROM m a LEFT JOIN m p ON p.user_id = a.user_id AND p.tenant_id = a.tenant_id AND p.mi = a.mi - 1
