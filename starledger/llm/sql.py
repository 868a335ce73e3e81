"""Brute-force DuckDB reference queries for the corpus jobs with exactly specified results."""


def _lower_case(text: str) -> str:
    return (
        f"translate({text}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
    )


def _extract_words(pattern: str) -> str:
    return f"coalesce(regexp_extract_all({_lower_case('text')}, '{pattern}'), [])"


_SPACED_WORDS = _extract_words(r"[^\x20\x09-\x0D]+")
_BARE_WORDS = _extract_words(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")

NEAR_DUPLICATES = f"""
WITH RECURSIVE shingles AS (
    SELECT DISTINCT doc_id, array_to_string(words[start:start + 4], ' ') AS shingle
    FROM (SELECT doc_id, {_SPACED_WORDS} AS words FROM documents),
         unnest(range(1, greatest(len(words) - 3, 2))) t(start)
    WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), links AS (
    SELECT one, other
    FROM (SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS common FROM shingles a JOIN shingles b USING (shingle)
          GROUP BY one, other)
    JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * common >= 75 * (a.n_shingles + b.n_shingles - common)
), reach(doc_id, reached) AS (
    SELECT doc_id, doc_id FROM documents UNION SELECT doc_id, other FROM reach JOIN links ON one = reached
)
SELECT doc_id, n_shingles, min(reached) AS component_id, doc_id = min(reached) AS kept
FROM sizes JOIN reach USING (doc_id) GROUP BY doc_id, n_shingles
"""

NEAREST_VECTORS = """
WITH points AS (
    SELECT vec_id, [floor(1024 * part::DOUBLE)::BIGINT FOR part IN embedding] AS parts FROM embeddings
    WHERE len([part FOR part IN embedding IF isfinite(part)]) = len(embedding)
), scores AS (
    SELECT query.vec_id AS query_id, other.vec_id,
           coalesce(list_sum([pair[1] * pair[2] FOR pair IN list_zip(query.parts, other.parts)]), 0)::BIGINT AS score
    FROM points query JOIN points other ON query.vec_id <> other.vec_id WHERE query.vec_id % 100 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank, vec_id, score
FROM scores QUALIFY rank <= 10
"""

BENCHMARK_OVERLAP = f"""
WITH texts AS (
    SELECT doc_id, {_BARE_WORDS} AS words FROM documents
), item_windows AS (
    SELECT item_id, least(len(words), 10) AS width, array_to_string(words[start:start + 9], ' ') AS passage
    FROM (SELECT item_id, {_BARE_WORDS} AS words FROM benchmark), unnest(range(1, greatest(len(words) - 8, 2))) t(start)
    WHERE len(words) > 0
), text_windows AS (
    SELECT doc_id, start, array_to_string(words[start:start + width - 1], ' ') AS passage
    FROM texts, (SELECT DISTINCT width FROM item_windows), unnest(range(1, len(words) - width + 2)) t(start)
), hits AS (
    SELECT doc_id, item_id::VARCHAR AS item, unnest(range(start, start + width)) AS place
    FROM text_windows JOIN item_windows USING (passage)
), figures AS (
    SELECT doc_id, count(DISTINCT place) AS n_hit, count(DISTINCT item) AS n_items,
           string_agg(DISTINCT item, ',' ORDER BY item) AS items
    FROM hits GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(items, '')) AS items_sha256, figures.n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN figures USING (doc_id)
"""

URL_VERDICTS = f"""
WITH rules(rule_host, rule_path, verdict) AS (
    VALUES ('org', '/', 'allow'), ('example.org', '/es/', 'block'), ('example.org', '/en/1', 'block'),
           ('com', '/fr/', 'allow'), ('com', '/de/', 'block')
), parts AS (
    SELECT page_id, {_lower_case("regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1)")} AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, host, path, rule_host || rule_path AS rule, coalesce(verdict, 'allow') AS verdict
FROM parts LEFT JOIN rules ON ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
"""
