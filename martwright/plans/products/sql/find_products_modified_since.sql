SELECT product_id, code, product_name FROM ${product_fields} WHERE modified_number >= 1601856000
