-- Plain products of the latest day, each row copying the day's first row of its name.
WITH plain AS (
    SELECT * FROM option_sheet
    WHERE obs_date = (SELECT max(obs_date) FROM option_sheet) AND product_name IS NOT NULL AND NOT regexp_full_match(product_name, '[\x{9}-\x{d}\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*') AND NOT regexp_matches(product_name, '옵션|택[0-9]+|[0-9]+종|[0-9]+송이|선택|골라담기|~|BEST[\x{9}-\x{d}\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*[0-9]+|/')
), firsts AS (
    SELECT product_name, min(row_no) AS first_row FROM plain GROUP BY product_name
)
SELECT p.row_no, p.obs_date, p.product_name,
       replace(replace(coalesce(f.option_name, ''), '빠른배달', ''), '새벽도착', '') AS option_name,
       coalesce(f.option_price, '') AS option_price,
       replace(replace(coalesce(f.kind, ''), '빠른배달', ''), '새벽도착', '') AS kind,
       coalesce(f.list_price, '') AS list_price,
       coalesce(f.discount_rate, '') AS discount_rate,
       coalesce(f.sale_price, '') AS sale_price
FROM plain p JOIN firsts m USING (product_name) JOIN plain f ON f.row_no = m.first_row
