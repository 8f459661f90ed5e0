SELECT path, line_no, ROW_NUMBER() OVER (PARTITION BY path ORDER BY line_no) AS seq, line
FROM batch_lines
WHERE regexp_matches(line, '[^\t\n\x{000B}\f\r \x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]')
