WITH digests AS (
    SELECT doc_id, sha256(${ascii_lower_text}) AS text_sha256 FROM documents
)
SELECT doc_id,
       max(doc_id) OVER equals AS keep_id,
       count(*) OVER equals AS group_size,
       doc_id IS NOT DISTINCT FROM max(doc_id) OVER equals AS kept,
       text_sha256
FROM digests
WINDOW equals AS (PARTITION BY text_sha256)
