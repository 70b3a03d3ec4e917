"""DuckDB equivalents of the corpus queries that can be expressed entirely in SQL."""

from string import ascii_lowercase, ascii_uppercase

_LOWERCASE_TEXT_SQL = (
    f"translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}')"
)

REPEATED_WINDOWS_REMOVED = r"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS line, doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), words AS (
    SELECT line, doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), windows AS (
    SELECT *, CASE WHEN count(*) OVER ahead = 13 THEN string_agg(word, ' ') OVER ahead END AS wording
    FROM words WINDOW ahead AS (PARTITION BY line ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)
), judged AS (
    SELECT *, wording IS NOT NULL AND min(doc_id) OVER (PARTITION BY wording) < doc_id AS repeated FROM windows
), covered AS (
    SELECT *, coalesce(bool_or(repeated) OVER (PARTITION BY line ORDER BY place ROWS 12 PRECEDING), false) AS removed
    FROM judged
), remains AS (
    SELECT line, count_if(removed) AS n_removed, string_agg(word, ' ' ORDER BY place) FILTER (NOT removed) AS kept
    FROM covered GROUP BY line
)
SELECT doc_id, len(words) AS n_words, coalesce(n_removed, 0)::BIGINT AS n_removed,
    sha256(coalesce(kept, '')) AS kept_sha256
FROM texts LEFT JOIN remains USING (line)
"""

TOP_COLLOCATIONS = rf"""
WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang,
        regexp_extract_all(unnest(regexp_split_to_array({_LOWERCASE_TEXT_SQL}, '[.,;:!?\x0A-\x0D]')), '[^\x20\x09]+') AS words
    FROM documents
), starts AS (
    SELECT *, unnest(range(1, len(words) - size + 2)) AS place FROM (SELECT *, unnest([1, 2, 3, 4]) AS size FROM pieces)
), counts AS MATERIALIZED (
    SELECT lang, words[place : place + size - 1] AS gram, count(*) AS uses FROM starts GROUP BY ALL
), candidates AS MATERIALIZED (
    SELECT lang, gram, uses AS a FROM counts WHERE len(gram) > 1 AND uses >= 30
), cuts AS (
    SELECT cut.*, head.uses AS l, tail.uses AS r, (2000000::HUGEINT * a // (l + r))::BIGINT AS score
    FROM (SELECT *, unnest(range(1, len(gram))) AS k FROM candidates) cut
    JOIN counts head ON head.lang = cut.lang AND head.gram = cut.gram[1 : k]
    JOIN counts tail ON tail.lang = cut.lang AND tail.gram = cut.gram[k + 1 : 4]
    QUALIFY row_number() OVER (PARTITION BY cut.lang, cut.gram ORDER BY score, k) = 1
), inner_parts AS (
    SELECT *, unnest([gram[1 : 2], gram[2 : 3], gram[3 : 4], gram[1 : 3], gram[2 : 4]]) AS part FROM candidates
), survivors AS (
    SELECT *, array_to_string(gram, ' ') AS phrase FROM cuts WHERE NOT EXISTS (
        FROM inner_parts longer
        WHERE longer.lang = cuts.lang AND part = cuts.gram AND part != longer.gram AND 100 * longer.a >= 80 * cuts.a)
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, encode(phrase)) AS rank,
    phrase, a, l, r, n, score
FROM survivors JOIN (SELECT lang, sum(uses)::BIGINT AS n FROM counts WHERE len(gram) = 1 GROUP BY lang) USING (lang)
QUALIFY rank <= 2000
"""

NEAR_COPY_COMPONENTS = rf"""
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x20\x09-\x0D]+') AS words FROM documents
), words AS (
    SELECT doc_id, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id, concat_ws(' ', word, lead(word) OVER along, lead(word, 2) OVER along) AS shingle
    FROM words WINDOW along AS (PARTITION BY doc_id ORDER BY place) QUALIFY place <= greatest(n_words - 2, 1)
), sizes AS MATERIALIZED (
    SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), common AS (
    SELECT one.doc_id AS one, other.doc_id AS other, count(*) AS shared
    FROM shingles one JOIN shingles other USING (shingle) GROUP BY ALL
), links AS MATERIALIZED (
    SELECT one, other FROM common JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared >= 85 * (a.n_shingles + b.n_shingles - shared)
), reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM sizes
    UNION SELECT doc_id, links.other FROM reached JOIN links ON links.one = reached.other
)
SELECT doc_id, n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
FROM sizes JOIN reached USING (doc_id) GROUP BY doc_id, n_shingles
"""

# DuckDB has no built-in CRC-32, so the query computes it bit by bit from the polynomial.
BENCHMARK_LIKE_DRAW = rf"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS line, doc_id, is_target,
        regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT doc_id, text, false AS is_target FROM documents UNION ALL SELECT NULL, text, true FROM benchmark)
), neighbours AS (
    SELECT line, is_target, unnest(words) AS word, unnest(words[2 :]) AS next_word FROM texts
), features AS MATERIALIZED (
    FROM (SELECT line, is_target, unnest([word, word || ' ' || next_word]) AS feature FROM neighbours)
    WHERE feature IS NOT NULL
), spelled AS (
    SELECT feature, list_transform(regexp_extract_all(hex(feature), '..'), lambda pair: ('0x' || pair)::BIGINT) AS bytes
    FROM (SELECT DISTINCT feature FROM features)
), hashed AS MATERIALIZED (
    SELECT feature, xor(4294967295, list_reduce(
        flatten(list_transform(bytes, lambda byte: [byte, 0, 0, 0, 0, 0, 0, 0])),
        lambda crc, fed: xor(xor(crc, fed) >> 1, (xor(crc, fed) & 1) * 3988292384), 4294967295)) % 10000 AS bucket
    FROM spelled
), counts AS (
    SELECT bucket, count_if(NOT is_target)::DOUBLE AS s, count_if(is_target)::DOUBLE AS t
    FROM features JOIN hashed USING (feature) GROUP BY bucket
), gains AS (
    SELECT bucket, floor(1000 * ln((t + 1) * (sum(s) OVER () + 10000) / ((s + 1) * (sum(t) OVER () + 10000)))) AS gain
    FROM counts
), weights AS (
    SELECT line, count(*) AS n_features, floor(sum(gain) / count(*))::BIGINT AS mean
    FROM features JOIN hashed USING (feature) JOIN gains USING (bucket) GROUP BY line
), scored AS (
    SELECT doc_id, coalesce(n_features, 0) AS n_features, coalesce(mean, 0) AS weight, len(words) >= 20 AS eligible,
        (('0x' || sha256('7:' || doc_id)[1 : 8])::BIGINT::DOUBLE + 0.5) / 4294967296 AS uniform,
        weight + floor(-1000 * ln(-ln(uniform)))::BIGINT AS score
    FROM texts LEFT JOIN weights USING (line) WHERE NOT is_target
), placed AS (
    SELECT *, row_number() OVER (ORDER BY eligible DESC, score DESC, doc_id) AS place FROM scored
)
SELECT doc_id, n_features, weight, score,
    CASE WHEN place <= 25 * count_if(eligible) OVER () // 100 THEN place END AS rank
FROM placed
"""
