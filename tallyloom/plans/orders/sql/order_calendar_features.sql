SELECT row_id, day AS ledger_date, year(day) AS year_no, quarter(day) AS quarter_no, month(day) AS month_no,
    week(day) AS iso_week, isodow(day) - 1 AS weekday_no, year_no || '-Q' || quarter_no AS quarter_label,
    year_no || '-' || month_no AS month_label
FROM ${ledger_dates}
