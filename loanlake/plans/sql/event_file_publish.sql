-- Lines stripped of Unicode white space and U+001C..U+001F at both ends; blank ones skipped.
SELECT file_name, line_no, value_text
FROM (
  SELECT file_name, line_no,
    regexp_replace(line, '^[\p{Z}\t\n\x0b\f\r\x{85}\x{1c}-\x{1f}]+|[\p{Z}\t\n\x0b\f\r\x{85}\x{1c}-\x{1f}]+$', '', 'g')
      AS value_text
  FROM event_files) t
WHERE length(value_text) > 0
ORDER BY file_name, line_no
