SELECT line_id, line FROM fare_lines
WHERE split_part(regexp_replace(regexp_replace(line, '^\x{FEFF}', ''), '\r\z', ''), ',', 1) <> 'medallion'
