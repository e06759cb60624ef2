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
), paid_by_bill AS (
  SELECT bill_id, sum(amount) AS paid FROM (SELECT DISTINCT payment_id, bill_id, amount FROM payments) GROUP BY bill_id
), rec AS (
  SELECT a.*, coalesce(p.paid, 0)::DECIMAL(20,2) AS paid,
    CASE WHEN a.amount IS NULL THEN NULL ELSE (a.amount - coalesce(p.paid, 0))::DECIMAL(20,2) END AS balance,
    CASE WHEN a.amount IS NULL THEN NULL WHEN coalesce(p.paid, 0) >= a.amount THEN 'paid'
         WHEN coalesce(p.paid, 0) > 0 THEN 'partial' ELSE 'unpaid' END AS status
  FROM amounts a LEFT JOIN paid_by_bill p ON p.bill_id = a.bill_id
)
SELECT bill_id, user_id, tenant_id, bill_date, energy, fc AS fixed_charge, tp AS tax_percent,
  CASE WHEN energy IS NULL THEN NULL ELSE tax END AS tax, amount FROM amounts
