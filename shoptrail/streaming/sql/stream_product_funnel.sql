SELECT * FROM {{product_level_summary}}
