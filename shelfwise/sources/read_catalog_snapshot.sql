-- The stored snapshot, row for row.
SELECT model_name, price_text, image_url, detail_url, spec FROM catalog_snapshot
