WITH span AS (
  SELECT user_id, least(min(move_in_date), min(move_out_date)) AS lo, greatest(max(move_in_date), max(move_out_date)) AS hi
  FROM tenants GROUP BY user_id HAVING least(min(move_in_date), min(move_out_date)) IS NOT NULL),
months AS (
  SELECT user_id, unnest(generate_series(date_trunc('month', lo), date_trunc('month', hi), INTERVAL 1 MONTH))::DATE AS m FROM span)
SELECT m.user_id, strftime(m.m, '%Y-%m') AS ym,
  (SELECT count(*) FROM tenants t WHERE t.user_id = m.user_id AND date_trunc('month', t.move_in_date) = m.m) AS move_ins,
  (SELECT count(*) FROM tenants t WHERE t.user_id = m.user_id AND date_trunc('month', t.move_out_date) = m.m) AS move_outs,
  (SELECT count(*) FROM tenants t WHERE t.user_id = m.user_id
     AND (t.move_in_date IS NULL OR t.move_in_date <= last_day(m.m)) AND (t.move_out_date IS NULL OR t.move_out_date > last_day(m.m))) AS resident_end
FROM months m
