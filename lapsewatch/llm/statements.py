"""Reference DuckDB queries that serve as a readable spec for the results expressible in SQL."""

EXACT_DUPLICATES_SQL = r"""
WITH normalised AS (
    SELECT doc_id,
           length(coalesce(text, '')) AS n_chars,
           regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS content
    FROM documents
)
SELECT doc_id,
       first(doc_id) OVER (PARTITION BY content ORDER BY n_chars DESC, doc_id) AS keep_id,
       count(*) OVER (PARTITION BY content) AS group_size,
       doc_id = keep_id AS kept,
       sha256(content) AS text_sha256
FROM normalised
"""

# The digest is base32-encoded by converting every five hex digits to four base32 characters.
ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id,
           coalesce(html, '') AS payload,
           sha1(payload) AS digest,
           max(page_id) OVER (PARTITION BY payload) AS response_id
    FROM pages
)
SELECT page_id,
       strlen(payload) AS payload_bytes,
       array_to_string(
           [substr('ABCDEFGHIJKLMNOPQRSTUVWXYZ234567',
                   1 + ((('0x' || substr(digest, n // 4 * 5 + 1, 5))::BIGINT
                         >> (15 - n % 4 * 5)) & 31),
                   1)
            FOR n IN range(32)],
           ''
       ) AS payload_digest,
       if(page_id = response_id, 'response', 'revisit') AS record_type,
       nullif(response_id, page_id) AS refers_to
FROM payloads
"""
