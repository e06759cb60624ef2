WITH s AS (
  SELECT user_id, property_name, count(*) AS tenants,
    lower(trim(regexp_replace(property_name, '[\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g'), ' ')) AS folded
  FROM tenants WHERE property_name IS NOT NULL GROUP BY user_id, property_name
), r AS (
  SELECT *, count(*) OVER (PARTITION BY user_id, folded) AS spellings,
    first_value(property_name) OVER (PARTITION BY user_id, folded ORDER BY tenants DESC, property_name) AS unified_name
  FROM s
)
SELECT user_id, property_name, tenants, unified_name FROM r WHERE spellings > 1
