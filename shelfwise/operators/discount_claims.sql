-- Rows that claim a discount, against the option's lowest price in the 30 days before.
WITH cleaned AS (
    SELECT *, regexp_replace(coalesce(option_name, ''), '^\(품절\)[\x{9}-\x{d}\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*', '') AS k,
           regexp_replace(replace(list_price, ',', ''), '^[\x{9}-\x{d}\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS l,
           regexp_replace(replace(option_price, ',', ''), '^[\x{9}-\x{d}\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS p
    FROM option_sheet
    WHERE product_name IS NOT NULL AND NOT regexp_full_match(product_name, '[\x{9}-\x{d}\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*')
), priced AS (
    SELECT row_no, obs_date, product_name, option_name, k,
           CASE WHEN regexp_full_match(l, '[0-9]+') THEN TRY_CAST(l AS BIGINT) END AS list_price,
           CASE WHEN regexp_full_match(p, '[0-9]+') THEN TRY_CAST(p AS BIGINT) END AS option_price
    FROM cleaned
), lows AS (
    SELECT product_name, k, obs_date, min(option_price) AS low FROM priced WHERE option_price IS NOT NULL GROUP BY ALL
), claims AS (
    SELECT c.*, (SELECT min(low) FROM lows o WHERE o.product_name = c.product_name AND o.k = c.k
                 AND o.obs_date >= c.obs_date - 30 AND o.obs_date < c.obs_date) AS prior_low
    FROM priced c WHERE c.list_price > c.option_price
)
SELECT row_no, obs_date, product_name, option_name, list_price, option_price, prior_low,
       CASE WHEN prior_low IS NULL THEN 'no_history' WHEN option_price < prior_low THEN 'real' ELSE 'not_lower' END AS verdict
FROM claims
