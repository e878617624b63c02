-- The catalog model whose words stand in a title as one unbroken run.
WITH titles AS (
    SELECT row_no, title, ' ' || trim(regexp_replace(lower(title), '[\x{9}-\x{d}\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ' ', 'g')) || ' ' AS words
    FROM price_sheet
), models AS (
    SELECT model_name, ' ' || trim(regexp_replace(lower(model_name), '[\x{9}-\x{d}\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ' ', 'g')) || ' ' AS words
    FROM catalog_snapshot
), ranked AS (
    SELECT row_no, model_name, row_number() OVER (
        PARTITION BY row_no ORDER BY len(string_split(m.words, ' ')) DESC, contains(title, model_name) DESC, model_name) AS n
    FROM titles t JOIN models m ON m.words <> '  ' AND contains(t.words, m.words)
)
SELECT row_no, title, model_name FROM titles LEFT JOIN (SELECT * FROM ranked WHERE n = 1) USING (row_no)
