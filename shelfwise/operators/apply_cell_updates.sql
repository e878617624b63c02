-- verified_price after the last non-NULL answer of each row.
WITH last AS (
    SELECT row_no, arg_max(answer, (answered_at, answer)) AS answer
    FROM review_answers WHERE answer IS NOT NULL GROUP BY row_no
)
SELECT p.row_no,
       CASE WHEN l.answer IS NULL THEN p.verified_price
            WHEN regexp_replace(l.answer, '^[\x{9}-\x{d}\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') = '' THEN NULL
            WHEN regexp_full_match(regexp_replace(l.answer, '^[\x{9}-\x{d}\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '[+-]?[0-9]+([.][0-9]+)?') THEN CAST(regexp_replace(l.answer, '^[\x{9}-\x{d}\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS DOUBLE)
            ELSE p.verified_price END AS verified_price
FROM price_sheet p LEFT JOIN last l USING (row_no)
