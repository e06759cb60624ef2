WITH priced AS (
  SELECT b.*, s.user_id IS NOT NULL AS has_settings,
    CASE WHEN b.units IS NULL THEN NULL
         WHEN s.user_id IS NULL THEN 0::DECIMAL(10,2)
         WHEN s.rate_mode = 'slab' THEN round(coalesce((SELECT sum(coalesce(greatest(0, (CASE WHEN x.hi IS NULL THEN b.units ELSE least(b.units, x.hi) END) - x.lo) * x.rate, 0)) FROM unnest(s.slabs) AS u(x)), 0), 2)::DECIMAL(10,2)
         ELSE round(b.units * coalesce(s.fixed_rate, 0), 2)::DECIMAL(10,2) END AS energy,
    coalesce(b.fixed_charge, s.default_fixed_charge, 0)::DECIMAL(10,2) AS fc,
    coalesce(b.tax_percent, s.default_tax_percent, 0)::DECIMAL(5,2) AS tp
  FROM bills b LEFT JOIN user_settings s ON s.user_id = b.user_id
), charged AS (
  SELECT *, round((energy + fc) * tp * 0.01, 2)::DECIMAL(10,2) AS tax FROM priced
), amounts AS (
  SELECT *, (energy + fc + tax + coalesce(pump, 0))::DECIMAL(10,2) AS amount FROM charged
), entries AS (
  SELECT tenant_id, user_id, bill_date AS entry_date, 'bill' AS kind, bill_id AS ref_id, amount FROM amounts WHERE amount IS NOT NULL
  UNION ALL
  SELECT b.tenant_id, b.user_id, p.paid_on, 'payment', p.payment_id, -p.amount
  FROM (SELECT DISTINCT payment_id, bill_id, paid_on, amount FROM payments) p JOIN bills b USING (bill_id)
)
SELECT tenant_id, row_number() OVER w AS seq, user_id, entry_date, kind, ref_id, amount,
  sum(amount) OVER (w ROWS UNBOUNDED PRECEDING) AS balance
FROM entries WINDOW w AS (PARTITION BY tenant_id ORDER BY entry_date, kind = 'payment', ref_id)
