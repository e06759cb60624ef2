SELECT b.tenant_id, count(*) AS payments, avg(p.paid_on - b.bill_date) AS mean_days,
  median((p.paid_on - b.bill_date)::DOUBLE) AS median_days,
  avg(CASE WHEN p.paid_on - b.bill_date <= 15 THEN 1.0 ELSE 0.0 END)::DOUBLE AS on_time_share
FROM (SELECT DISTINCT * FROM payments) p JOIN bills b ON b.bill_id = p.bill_id GROUP BY b.tenant_id
