-- Latest-day rows whose product name is absent the day before.
WITH named AS (SELECT * FROM option_sheet WHERE product_name IS NOT NULL AND NOT regexp_full_match(product_name, '[\x{9}-\x{d}\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*'))
SELECT row_no, obs_date, product_name FROM named t
WHERE obs_date = (SELECT max(obs_date) FROM option_sheet)
  AND NOT EXISTS (SELECT 1 FROM named y WHERE y.obs_date = (SELECT max(obs_date) FROM option_sheet) - INTERVAL 1 DAY AND y.product_name = t.product_name)
