-- Lines of pair_lines holding at least one token, unchanged.
SELECT line_id, line FROM pair_lines
WHERE len(regexp_extract_all(line, '[^ \t\n\r\f]+')) > 0
