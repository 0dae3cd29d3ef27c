SELECT row_id, order_no, ledger_date, customername, sku, brand, model_family, item_condition, quantity, unit_cost,
    unit_price
FROM ${build_sales_table}
