WITH b AS (SELECT *, row_number() OVER (PARTITION BY tenant_id ORDER BY bill_date, bill_id) AS rn FROM bills WHERE units IS NOT NULL),
s AS (
  SELECT b.bill_id, b.tenant_id, b.units, (b.units * 100)::HUGEINT AS u,
    (SELECT sum((p.units * 100)::HUGEINT)::HUGEINT FROM b p WHERE p.tenant_id = b.tenant_id AND p.rn BETWEEN b.rn - 6 AND b.rn - 1) AS total,
    (SELECT sum((p.units * 100)::HUGEINT * (p.units * 100)::HUGEINT)::HUGEINT FROM b p WHERE p.tenant_id = b.tenant_id AND p.rn BETWEEN b.rn - 6 AND b.rn - 1) AS squares,
    (SELECT count(*) FROM b p WHERE p.tenant_id = b.tenant_id AND p.rn BETWEEN b.rn - 6 AND b.rn - 1) AS n,
    (SELECT avg(p.units::DOUBLE) FROM b p WHERE p.tenant_id = b.tenant_id AND p.rn BETWEEN b.rn - 6 AND b.rn - 1) AS mean,
    (SELECT stddev_samp(p.units::DOUBLE) FROM b p WHERE p.tenant_id = b.tenant_id AND p.rn BETWEEN b.rn - 6 AND b.rn - 1) AS sd
  FROM b)
SELECT bill_id, tenant_id, units, CASE WHEN n >= 2 THEN mean END AS prior_mean, CASE WHEN n >= 2 THEN sd END AS prior_sd,
  coalesce(n >= 3 AND (n * u - total) * (n * u - total) * (n - 1) > 9 * n * (n * squares - total * total), false) AS flagged
FROM s
