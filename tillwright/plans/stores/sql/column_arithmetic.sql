-- Each store week's doubled and combined sales.
SELECT report_id, sales * 2 AS doubled_sales, sales + web_sales AS combined_sales FROM store_weeks
