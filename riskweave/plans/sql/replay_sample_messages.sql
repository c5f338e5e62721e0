-- Accepted exported lines as messages: the UTF-8 bytes of the trimmed object text.
WITH lines AS (
  SELECT *, regexp_replace(regexp_replace(line, '^\x{FEFF}', ''), '^\s+|\s+$', '', 'g') AS t
  FROM replay_lines
), classified AS (
  SELECT *,
         CASE WHEN t = '' THEN 'blank'
              WHEN t LIKE '{%}' AND json_valid(t) AND json_type(t) = 'OBJECT' THEN NULL
              WHEN json_valid(t) AND json_type(t) <> 'OBJECT' AND t NOT LIKE '{%'
                   AND NOT regexp_matches(t, '(^|[^"A-Za-z])(NaN|Infinity)([^"A-Za-z]|$)') THEN 'not_object'
              ELSE 'invalid' END AS reason
  FROM lines
)
SELECT line_id, encode(t) AS value FROM classified WHERE reason IS NULL
