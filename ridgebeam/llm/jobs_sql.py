"""Brute-force DuckDB SQL reference queries for the corpus jobs that produce exact results."""

_LOWER_CASE = "'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'"
_TEXT = f"translate(coalesce(text, ''), {_LOWER_CASE})"
_TERMS = rf"regexp_extract_all({_TEXT}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"

BENCHMARK_CONTAMINATION_SQL = f"""
WITH docs AS (SELECT doc_id, {_TERMS} AS words FROM documents),
items AS (SELECT item_id, {_TERMS} AS words, least(len(words), 13) AS n FROM benchmark),
windows AS (
    SELECT item_id, n,
           unnest([array_to_string(words[i:i + n - 1], ' ') FOR i IN range(1, len(words) - n + 2)]) AS phrase
    FROM items WHERE n > 0
), stretches AS (
    SELECT doc_id, start, n,
           string_agg(word, ' ') OVER (PARTITION BY doc_id, n ORDER BY start
                                       ROWS BETWEEN CURRENT ROW AND n - 1 FOLLOWING) AS phrase
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS start FROM docs),
         (SELECT DISTINCT n FROM windows)
), hits AS (
    SELECT doc_id, count(DISTINCT word_no) AS n_hit, list_sort(list_distinct(list(item_id::VARCHAR))) AS ids
    FROM (SELECT doc_id, item_id, unnest(range(start, start + n)) AS word_no
          FROM stretches JOIN windows USING (phrase, n))
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(ids), 0) AS n_items,
       sha256(coalesce(array_to_string(ids, ','), '')) AS items_sha256,
       coalesce(20 * n_hit >= len(words), false) AS contaminated
FROM docs LEFT JOIN hits USING (doc_id)"""

NEAR_DUPLICATES_SQL = rf"""
WITH RECURSIVE docs AS (SELECT doc_id, regexp_extract_all({_TEXT}, '[^\x20\x09-\x0D]+') AS words FROM documents),
shingles AS (
    SELECT DISTINCT doc_id,
           unnest([array_to_string(words[i:i + 3], ' ') FOR i IN range(1, greatest(len(words) - 2, 2))]) AS shingle
    FROM docs WHERE len(words) > 0
), sizes AS (SELECT doc_id, count(shingle) AS n_shingles FROM docs LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
links AS (
    SELECT one, other
    FROM (SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS common
          FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL)
    JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * common >= 80 * (a.n_shingles + b.n_shingles - common)
), reach AS (
    SELECT doc_id, doc_id AS reached FROM docs
    UNION SELECT doc_id, other FROM reach JOIN links ON one = reached
)
SELECT doc_id, n_shingles, min(reached) AS component_id, doc_id = min(reached) AS kept
FROM sizes JOIN reach USING (doc_id) GROUP BY doc_id, n_shingles"""

TOP_INNER_PRODUCTS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scores AS (
    SELECT q.vec_id AS query_id, v.vec_id, list_inner_product(q.vector, v.vector)::BIGINT AS score
    FROM vectors q JOIN vectors v ON q.vec_id != v.vec_id WHERE q.vec_id % 50 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank, vec_id, score
FROM scores QUALIFY rank <= 5"""
