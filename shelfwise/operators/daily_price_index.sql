-- Chained price index over the options priced on a day and on the sheet's preceding day.
WITH named AS (SELECT * FROM option_sheet WHERE product_name IS NOT NULL AND NOT regexp_full_match(product_name, '[\x{9}-\x{d}\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*')),
firsts AS (
    SELECT product_name, coalesce(option_name, '') AS o, obs_date,
           regexp_replace(replace(arg_min(struct_pack(p := option_price), row_no).p, ',', ''), '^[\x{9}-\x{d}\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS p
    FROM named GROUP BY ALL
), priced AS (
    SELECT product_name, o, obs_date, TRY_CAST(p AS BIGINT) AS price FROM firsts
    WHERE regexp_full_match(p, '[0-9]+') AND TRY_CAST(p AS BIGINT) > 0
), calendar AS (
    SELECT obs_date, lag(obs_date) OVER (ORDER BY obs_date) AS before FROM (SELECT DISTINCT obs_date FROM named)
), moves AS (
    SELECT c.obs_date, count(*) AS matched, avg(ln(t.price / y.price)) AS move
    FROM calendar c JOIN priced t ON t.obs_date = c.obs_date
    JOIN priced y ON y.obs_date = c.before AND y.product_name = t.product_name AND y.o = t.o
    GROUP BY c.obs_date
)
SELECT obs_date, coalesce(matched, 0) AS matched, exp(move) AS relative,
       100 * exp(coalesce(sum(move) OVER (ORDER BY obs_date), 0)) AS price_index
FROM calendar LEFT JOIN moves USING (obs_date)
