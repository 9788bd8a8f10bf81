"""Reference DuckDB SQL queries that compute the expected results of the corpus jobs on small tables."""

_WORDS = r"regexp_extract_all(coalesce({}, ''), '[^\x20\x09-\x0D]+')"
_LOWER = "translate({}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"


def _word_ngrams_sql(n: int) -> str:
    """Build a subquery that concatenates each word in the ``split`` table with up to ``n - 1`` following words."""
    lead_exprs = ", ".join(
        f"lead(word, {offset}) OVER (PARTITION BY doc_id ORDER BY place)"
        for offset in range(1, n)
    )
    word_cols = "doc_id, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place"
    return f"(SELECT *, concat_ws(' ', word, {lead_exprs}) AS shingle FROM (SELECT {word_cols} FROM split))"


NEAREST_EMBEDDINGS = """
WITH vectors AS (
    SELECT vec_id, [floor(1024 * x::DOUBLE) FOR x IN embedding] AS v
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.v, c.v)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id
    WHERE q.vec_id % 100 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scored
QUALIFY rank <= 10
"""

QUALITY_BASE_MEASURES = rf"""
WITH split AS (
    SELECT doc_id, coalesce(text, '') AS text, {_WORDS.format("text")} AS words,
        [l FOR l IN string_split(coalesce(text, ''), chr(10)) IF regexp_matches(l, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), windows AS (
    FROM {_word_ngrams_sql(3)} WHERE place <= n_words - 2 QUALIFY count(*) OVER (PARTITION BY doc_id, shingle) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT place + step) AS n FROM windows, range(3) steps(step) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(n, 0) AS n_repeat_words, n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM split LEFT JOIN covered USING (doc_id)
"""

NEAR_DUPLICATE_GROUPS = f"""
WITH RECURSIVE split AS (
    SELECT doc_id, {_WORDS.format(_LOWER.format("text"))} AS words FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, shingle FROM {_word_ngrams_sql(4)} WHERE place <= greatest(n_words - 3, 1)
), sizes AS (
    SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), shared AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS common
    FROM shingles a JOIN shingles b USING (shingle)
    GROUP BY ALL
), links AS (
    SELECT one, other
    FROM shared JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * common >= 85 * (a.n + b.n - common)
), reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT reached.doc_id, links.other FROM reached JOIN links ON links.one = reached.other
)
SELECT doc_id, n AS n_shingles, min(other) AS component_id FROM reached JOIN sizes USING (doc_id) GROUP BY ALL
"""

LINE_DEDUP_DIGESTS = rf"""
WITH lines AS (
    SELECT doc_id, unnest(own) AS line, generate_subscripts(own, 1) AS place
    FROM (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS own FROM documents)
), keyed AS (
    SELECT *, regexp_replace({_LOWER.format("line")}, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS key FROM lines
), judged AS (
    SELECT *, length(key) >= 10 AND doc_id > min(doc_id) OVER (PARTITION BY key) AS dropped FROM keyed
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), '')) AS kept_sha256
FROM judged
GROUP BY doc_id
"""

_TERMS = rf"unnest(regexp_extract_all({_LOWER.format('text')}, '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+'))"

BENCHMARK_MATCHES = f"""
WITH counts AS (
    SELECT doc_id, term, count(*) AS tf FROM (SELECT doc_id, {_TERMS} AS term FROM documents) GROUP BY ALL
), corpus AS (
    SELECT count(DISTINCT doc_id) AS n_docs, sum(tf) AS n_terms FROM counts
), weighted AS (
    SELECT doc_id, term, tf, 25 + (75 * sum(tf) OVER (PARTITION BY doc_id) * n_docs) // n_terms AS m,
        floor(1000 * ln((2 * n_docs + 2) / (2 * count(*) OVER (PARTITION BY term) + 1)))::BIGINT AS w
    FROM counts, corpus
), scored AS (
    SELECT item_id, doc_id, sum(w * ((1000000000 * tf) // (1000 * tf + 8 * m)))::BIGINT AS score
    FROM (SELECT item_id, {_TERMS} AS term FROM benchmark) JOIN weighted USING (term)
    GROUP BY ALL
)
SELECT item_id, (row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id))::INT AS rank, doc_id, score
FROM scored
WHERE score > 0
QUALIFY rank <= 10
"""

ARCHIVED_PAGES = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload, max(page_id) OVER (PARTITION BY html) AS last_id FROM pages
)
SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
    if(payload_bytes >= 1000 AND page_id < last_id, 'revisit', 'response') AS record_type,
    if(record_type = 'revisit', last_id, NULL) AS refers_to
FROM payloads
"""
