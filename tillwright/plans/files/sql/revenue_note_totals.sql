-- The count, total and average of each note's revenue figures.
WITH note_lines AS (
    SELECT note_id, trim(unnest(string_split(content, chr(10))), ' ' || chr(9) || chr(13)) AS line FROM revenue_notes
), figures AS (
    SELECT
        note_id, line,
        try_cast(regexp_extract(line, '^Revenue: *(-?[0-9]{1,12}(\.[0-9]{1,2})?)$', 1) AS DECIMAL(14, 2)) AS amount
    FROM note_lines WHERE line <> ''
)
SELECT
    note_id, count(amount) AS n_figures, count(line) - count(amount) AS n_other,
    coalesce(sum(amount), 0)::DOUBLE AS total_revenue, sum(amount)::DOUBLE / count(amount) AS average_revenue
FROM revenue_notes LEFT JOIN figures USING (note_id) GROUP BY note_id
