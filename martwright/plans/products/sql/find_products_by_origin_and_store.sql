SELECT product_id, code, creator, product_name, brands
FROM ${product_fields}
WHERE list_contains(origins, 'Veskadale, TX') AND list_contains(stores, 'Pelvane Market')
