-- load_enrichment_sheet
SELECT id AS customer_id, neighborhood, channel, favorite_item, loyalty_points, opt_in, notes FROM customer_sheet
