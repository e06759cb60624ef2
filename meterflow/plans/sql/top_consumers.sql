WITH m AS (
  SELECT user_id, tenant_id, strftime(bill_date, '%Y-%m') AS ym, sum(units)::DECIMAL(22,2) AS units
  FROM bills WHERE units IS NOT NULL GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY user_id, ym ORDER BY units DESC, tenant_id) AS rank FROM m)
SELECT user_id, ym, rank::INTEGER AS rank, tenant_id, units FROM r WHERE rank <= 5
