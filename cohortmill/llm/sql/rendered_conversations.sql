WITH turns AS (
    SELECT DISTINCT conv_id, turn, coalesce(role, 'unknown') AS speaker, coalesce(text, '') AS said
    FROM conversations WHERE conv_id IS NOT NULL
),
numbered AS (
    SELECT *,
           row_number() OVER (
               PARTITION BY conv_id
               ORDER BY turn NULLS LAST, md5(concat_ws(':', length(speaker), speaker, said))
           ) AS place,
           '<|im_start|>' || speaker || chr(10) AS head,
           said || '<|im_end|>' || chr(10) AS body
    FROM turns
),
wholes AS (
    SELECT conv_id, list([speaker, said] ORDER BY place) AS content FROM numbered GROUP BY conv_id
),
superseded AS (
    SELECT a.conv_id
    FROM wholes a JOIN wholes b ON a.content[1] = b.content[1]
    WHERE b.content[:len(a.content)] = a.content
      AND (len(b.content) > len(a.content) OR b.conv_id < a.conv_id)
),
placed AS (
    SELECT *, (place - 1) // 1000 AS part,
           sum(length(head || body)) OVER (
               PARTITION BY conv_id, (place - 1) // 1000 ORDER BY place
           )::INT AS ends_at
    FROM numbered ANTI JOIN superseded USING (conv_id)
)
SELECT conv_id, part, count(*) AS n_turns, string_agg(head || body, '' ORDER BY place) AS text,
       coalesce(
           list({'begin': (ends_at - length(body))::INT, 'end': ends_at} ORDER BY place)
               FILTER (speaker = 'assistant'),
           []
       ) AS learned_spans
FROM placed
GROUP BY conv_id, part
