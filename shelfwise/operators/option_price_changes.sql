-- Day-over-day option price changes; the lowest row_no represents a day.
WITH named AS (SELECT * FROM option_sheet WHERE product_name IS NOT NULL AND NOT regexp_full_match(product_name, '[\x{9}-\x{d}\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*')),
days AS (
    SELECT product_name, coalesce(option_name, '') AS option_name, obs_date,
           arg_min(struct_pack(p := option_price), row_no).p AS option_price
    FROM named GROUP BY ALL
), priced AS (
    SELECT product_name, option_name, obs_date, CASE WHEN regexp_full_match(regexp_replace(replace(option_price, ',', ''), '^[\x{9}-\x{d}\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '[0-9]+') THEN TRY_CAST(regexp_replace(replace(option_price, ',', ''), '^[\x{9}-\x{d}\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS BIGINT) END AS price FROM days
), stepped AS (
    SELECT *, lag(obs_date) OVER w AS prev_date, lag(price) OVER w AS prev_price
    FROM priced WINDOW w AS (PARTITION BY product_name, option_name ORDER BY obs_date)
)
SELECT product_name, option_name, obs_date, prev_date, prev_price, price,
       CASE WHEN price IS NULL OR prev_price IS NULL THEN NULL
            WHEN price > prev_price THEN 'up' WHEN price < prev_price THEN 'down' ELSE 'same' END AS change
FROM stepped WHERE prev_date IS NOT NULL
