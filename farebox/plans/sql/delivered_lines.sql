-- A delivered file read back as lines: the file-start byte-order mark and a
-- trailing carriage return belong to the file format, not to the line.
SELECT file_name,
       regexp_replace(CASE WHEN line_no = 1 THEN regexp_replace(line, '^\x{FEFF}', '') ELSE line END, '\r\z', '') AS value
FROM fare_lines
