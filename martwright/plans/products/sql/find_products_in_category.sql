SELECT product_id, product_name
FROM ${product_fields}
WHERE list_contains(category_list, 'Snacks, Sweet snacks, Confectioneries, Candies, Chews')
