SELECT * FROM ${clean_order_ledger} JOIN ${clean_product_master} USING (sku)
