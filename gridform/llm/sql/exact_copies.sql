SELECT doc_id,
       max(doc_id) OVER equals AS keep_id,
       count(*) OVER equals AS group_size,
       doc_id = max(doc_id) OVER equals AS kept,
       sha256(lowered) AS text_sha256
FROM (SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS lowered
      FROM documents)
WINDOW equals AS (PARTITION BY lowered)
