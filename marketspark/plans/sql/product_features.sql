SELECT product_id,
       product_name_lenght AS product_name_length,
       product_description_lenght AS product_description_length,
       product_photos_qty,
       if(isnan(product_weight_g), NULL, product_weight_g) AS product_weight_g,
       if(isnan(product_length_cm), NULL, product_length_cm) AS product_length_cm,
       if(isnan(product_height_cm), NULL, product_height_cm) AS product_height_cm,
       if(isnan(product_width_cm), NULL, product_width_cm) AS product_width_cm,
       product_category_name_english AS category
FROM products
JOIN product_category_name_translation USING (product_category_name)
