-- Each store week's profit with its sign in words.
SELECT report_id, store_id, week_end, profit, ['Negative', 'Zero', 'Positive'][sign(profit) + 2] AS profit_sign
FROM store_weeks
