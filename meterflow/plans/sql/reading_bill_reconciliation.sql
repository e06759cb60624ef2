WITH r AS (SELECT DISTINCT * FROM meter_readings), p AS (
  SELECT r.*, (SELECT r2.reading FROM r r2 WHERE r2.tenant_id = r.tenant_id AND r2.reading IS NOT NULL
      AND (r2.read_on, r2.reading_id) < (r.read_on, r.reading_id) ORDER BY r2.read_on DESC, r2.reading_id DESC LIMIT 1) AS prev
  FROM r), c AS (
  SELECT tenant_id, read_on,
    CASE WHEN reading IS NOT NULL AND prev IS NOT NULL AND reading >= prev THEN reading - prev END AS units
  FROM p
), metered AS (
  SELECT tenant_id, strftime(read_on, '%Y-%m') AS ym, sum(units)::DECIMAL(22,2) AS metered_units, count(*) AS readings
  FROM c WHERE units IS NOT NULL GROUP BY ALL
), billed AS (
  SELECT tenant_id, strftime(bill_date, '%Y-%m') AS ym, sum(units)::DECIMAL(22,2) AS billed_units, count(*) AS bills
  FROM bills WHERE units IS NOT NULL GROUP BY ALL
)
SELECT coalesce(m.tenant_id, b.tenant_id) AS tenant_id, t.user_id, coalesce(m.ym, b.ym) AS ym, m.metered_units, b.billed_units,
  (b.billed_units - m.metered_units)::DECIMAL(22,2) AS gap, coalesce(m.readings, 0) AS readings, coalesce(b.bills, 0) AS bills
FROM metered m FULL OUTER JOIN billed b ON b.tenant_id = m.tenant_id AND b.ym = m.ym
LEFT JOIN tenants t ON t.tenant_id = coalesce(m.tenant_id, b.tenant_id)
