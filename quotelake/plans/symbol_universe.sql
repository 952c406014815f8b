-- Distinct non-blank symbols of the symbol list, surrounding white space removed.
SELECT DISTINCT regexp_replace(line, '^\s+|\s+$', '', 'g') AS symbol
FROM symbol_lines
WHERE length(regexp_replace(line, '^\s+|\s+$', '', 'g')) > 0
