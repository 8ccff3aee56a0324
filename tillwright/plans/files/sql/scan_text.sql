-- Each note's whole text with its length in bytes and lines.
SELECT
    note_id, content, strlen(content) AS n_bytes,
    len(string_split(content, chr(10))) - (content = '' OR ends_with(content, chr(10)))::INT AS n_lines
FROM revenue_notes WHERE content IS NOT NULL
