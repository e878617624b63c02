-- The ten deepest discounts per day, ties by lower row_no.
WITH rated AS (
    SELECT obs_date, row_no, product_name, option_name,
           TRY_CAST(replace(regexp_replace(discount_rate, '^[\x{9}-\x{d}\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '%', '') AS INTEGER) AS discount_pct
    FROM option_sheet
    WHERE product_name IS NOT NULL AND NOT regexp_full_match(product_name, '[\x{9}-\x{d}\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*') AND regexp_full_match(regexp_replace(discount_rate, '^[\x{9}-\x{d}\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '-?[0-9]+%')
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY obs_date ORDER BY discount_pct DESC, row_no) AS rank
    FROM rated WHERE discount_pct IS NOT NULL
)
SELECT obs_date, rank, row_no, product_name, option_name, discount_pct FROM ranked WHERE rank <= 10
