-- MurmurHash3 (x86, 32 bits, seed 42) of each distinct ASCII `term` in `uses`, unsigned.
WITH chunked AS (
    SELECT term, length(term) AS n,
           [list_sum([ascii(substr(term, start + k + 1, 1))::HUGEINT << (8 * k) FOR k IN range(4)])
            FOR start IN range(0, length(term) + 1, 4)] AS chunks
    FROM (SELECT DISTINCT term FROM uses)
), scrambled AS (
    SELECT term, n,
           [(((k << 15) | (k >> 17)) * 461845907) & 4294967295
            FOR k IN [(chunk * 3432918353) & 4294967295 FOR chunk IN chunks]] AS blocks
    FROM chunked
), mixed AS (
    SELECT term, xor(n, xor(blocks[-1], list_reduce(
        blocks[:-2],
        lambda h, k: (((xor(h, k) << 13) | (xor(h, k) >> 19)) * 5 + 3864292196) & 4294967295,
        42::HUGEINT))) AS h
    FROM scrambled
), spread AS (
    SELECT term, (xor(h, h >> 16) * 2246822507) & 4294967295 AS once,
           (xor(once, once >> 13) * 3266489909) & 4294967295 AS twice
    FROM mixed
)
SELECT term, xor(twice, twice >> 16)::BIGINT AS hash
FROM spread
