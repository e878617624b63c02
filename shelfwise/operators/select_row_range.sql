-- Sheet rows from row 2 on.
SELECT * FROM price_sheet WHERE row_no >= 2
