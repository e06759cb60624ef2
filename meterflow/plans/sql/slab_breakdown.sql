SELECT b.bill_id, x.lo AS band_lo, x.hi AS band_hi, x.rate,
  greatest(0, (CASE WHEN x.hi IS NULL THEN b.units ELSE least(b.units, x.hi) END) - x.lo)::DECIMAL(12,2) AS band_units,
  round(greatest(0, (CASE WHEN x.hi IS NULL THEN b.units ELSE least(b.units, x.hi) END) - x.lo) * x.rate, 2)::DECIMAL(10,2) AS band_charge
FROM bills b JOIN user_settings s ON s.user_id = b.user_id AND s.rate_mode = 'slab', unnest(s.slabs) AS u(x)
WHERE b.units > 0 AND greatest(0, (CASE WHEN x.hi IS NULL THEN b.units ELSE least(b.units, x.hi) END) - x.lo) > 0
