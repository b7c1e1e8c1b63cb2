SELECT * FROM feedback
WHERE username IS NOT NULL AND regexp_replace(username, '^\s+|\s+$', '', 'g') <> ''
  AND text IS NOT NULL AND regexp_replace(text, '^\s+|\s+$', '', 'g') <> ''
