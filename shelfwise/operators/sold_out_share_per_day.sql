-- Options and sold-out options per day and option product.
SELECT obs_date, product_name, count(*) AS options,
       count(*) FILTER (WHERE starts_with(option_name, '(품절)')) AS sold_out,
       count(*) FILTER (WHERE starts_with(option_name, '(품절)')) / count(*) AS share
FROM option_sheet WHERE product_name IS NOT NULL AND NOT regexp_full_match(product_name, '[\x{9}-\x{d}\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*') AND kind = '옵션'
GROUP BY obs_date, product_name
