-- For each distinct content (all columns but row_no), its lowest row.
SELECT min(row_no) AS row_no, obs_date, product_name, option_name, option_price, kind, list_price,
       discount_rate, sale_price
FROM option_sheet
GROUP BY obs_date, product_name, option_name, option_price, kind, list_price, discount_rate, sale_price
