-- Named sheet rows with the option-lookup flag.
SELECT row_no, product_name, regexp_matches(product_name, '옵션|택[0-9]+|[0-9]+종|[0-9]+송이|선택|골라담기|~|BEST[\x{9}-\x{d}\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*[0-9]+|/') AS needs_lookup
FROM option_sheet WHERE product_name IS NOT NULL AND NOT regexp_full_match(product_name, '[\x{9}-\x{d}\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*')
