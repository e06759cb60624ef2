WITH r AS (SELECT DISTINCT reading_id, tenant_id, read_on, reading FROM meter_readings), c AS (
  SELECT tenant_id, strftime(read_on, '%Y-%m') AS ym, reading,
    last_value(reading IGNORE NULLS) OVER (PARTITION BY tenant_id ORDER BY read_on, reading_id
      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev
  FROM r
), months AS (
  SELECT tenant_id, ym, sum(reading - prev) AS units FROM c
  WHERE NOT EXISTS (SELECT 1 FROM bills b WHERE b.tenant_id = c.tenant_id AND strftime(b.bill_date, '%Y-%m') = c.ym)
  GROUP BY ALL HAVING bool_and(coalesce(reading >= prev, false))
), priced AS (
  SELECT m.tenant_id, m.ym, t.user_id, m.units,
    CASE WHEN s.user_id IS NULL THEN 0
         WHEN s.rate_mode = 'slab' THEN round(coalesce((SELECT sum(coalesce(greatest(0, (CASE WHEN x.hi IS NULL THEN m.units ELSE least(m.units, x.hi) END) - x.lo) * x.rate, 0)) FROM unnest(s.slabs) AS u(x)), 0), 2)
         ELSE round(m.units * coalesce(s.fixed_rate, 0), 2) END::DECIMAL(24,2) AS energy,
    coalesce(s.default_fixed_charge, 0)::DECIMAL(10,2) AS fixed_charge, coalesce(s.default_tax_percent, 0)::DECIMAL(5,2) AS tax_percent
  FROM months m JOIN tenants t ON t.tenant_id = m.tenant_id LEFT JOIN user_settings s ON s.user_id = t.user_id
), taxed AS (
  SELECT *, round((energy + fixed_charge) * tax_percent * 0.01, 2)::DECIMAL(24,2) AS tax FROM priced
)
SELECT *, energy + fixed_charge + tax AS amount FROM taxed
