-- The cheapest other model that has every feature of a model for less, by comparing all models.
WITH read AS (
    SELECT model_name,
           regexp_replace(replace(replace(price_text, ',', ''), '원', ''), '^[\x{9}-\x{d}\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS digits,
           list_distinct(list_filter(list_transform(string_split(spec, '/'), lambda part: regexp_replace(part, '^[\x{9}-\x{d}\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')),
                                     lambda part: part <> '')) AS features
    FROM catalog_snapshot
), models AS (
    SELECT model_name, TRY_CAST(digits AS BIGINT) AS price, features
    FROM read
    WHERE regexp_full_match(digits, '[+-]?[0-9]+') AND TRY_CAST(digits AS BIGINT) IS NOT NULL AND len(features) > 0
), found AS (
    SELECT m.model_name, min({'price': o.price, 'name': o.model_name}) AS best
    FROM models m JOIN models o ON o.price < m.price AND list_has_all(o.features, m.features)
    GROUP BY m.model_name
)
SELECT model_name, price, best.name AS alternative, best.price AS alternative_price
FROM models LEFT JOIN found USING (model_name)
