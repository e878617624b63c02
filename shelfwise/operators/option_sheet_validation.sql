-- First broken rule of every sheet row (NULL when valid).
WITH firsts AS (
    SELECT *, min(row_no) OVER (PARTITION BY obs_date, product_name, option_name, option_price, kind,
                                             list_price, discount_rate, sale_price) AS first_row
    FROM option_sheet
)
SELECT row_no,
       CASE WHEN product_name IS NULL OR regexp_full_match(product_name, '[\x{9}-\x{d}\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*') THEN 'no_name'
            WHEN option_price IS NULL OR NOT regexp_full_match(regexp_replace(option_price, '^[\x{9}-\x{d}\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '[0-9]+|[0-9]{1,3}(,[0-9]{3})+') THEN 'bad_price'
            WHEN coalesce(discount_rate, '') <> '' AND NOT regexp_full_match(discount_rate, '-?[0-9]+%') THEN 'bad_rate'
            WHEN row_no > first_row THEN 'duplicate' END AS reason
FROM firsts
