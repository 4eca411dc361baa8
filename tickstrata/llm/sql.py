"""Those columns of the corpus queries that SQL can state, in plain DuckDB SQL. The tests compare the two."""

_WORDS_EXPR = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"

# Each step caps the sources that are above their limit and shares the rest anew.
SOURCE_TARGETS = f"""
WITH RECURSIVE sized AS (SELECT doc_id, source, len({_WORDS_EXPR}) AS size FROM documents),
sources AS (
    SELECT source, sum(size)::BIGINT AS source_size, (SELECT sum(size) FROM sized) AS total,
           (row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3 + 1 AS weight
    FROM sized GROUP BY source),
levels (step, level) AS (
    SELECT 0, 0::DOUBLE
    UNION ALL
    SELECT step + 1,
           (SELECT (any_value(total) - coalesce(sum(3 * source_size) FILTER (weight * level > 3 * source_size), 0))
                   / sum(weight) FILTER (weight * level <= 3 * source_size)
            FROM sources)
    FROM levels WHERE step <= (SELECT count(*) FROM sources))
SELECT doc_id, size, source_size, least(3 * source_size, weight * (SELECT max(level) FROM levels)) AS target
FROM sized JOIN sources ON sized.source IS NOT DISTINCT FROM sources.source
"""

BASE_QUALITY_MEASURES = rf"""
WITH split AS (
    SELECT doc_id, coalesce(text, '') AS text, {_WORDS_EXPR} AS words,
           [line for line in string_split(coalesce(text, ''), chr(10))
            if regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents),
windows AS (
    SELECT doc_id, unnest(range(1, len(words) - 6)) AS place,
           unnest([array_to_string(words[place:place + 7], ' ') for place in range(1, len(words) - 6)]) AS content
    FROM split),
repeated AS (SELECT doc_id, place FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, content) > 1),
covered AS (
    SELECT doc_id, count(DISTINCT word) AS repeats
    FROM (SELECT doc_id, unnest(range(place, place + 8)) AS word FROM repeated) GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, coalesce(list_sum([len(word) for word in words]), 0)::BIGINT AS word_chars,
       len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(repeats, 0) AS n_repeat_words, n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed
FROM split LEFT JOIN covered USING (doc_id)
"""

RESPONSES_AND_REVISITS = """
SELECT page_id, strlen(payload) AS payload_bytes,
       CASE WHEN page_id = response THEN 'response' ELSE 'revisit' END AS record_type,
       nullif(response, page_id) AS refers_to
FROM (SELECT page_id, coalesce(html, '') AS payload, max(page_id) OVER (PARTITION BY coalesce(html, '')) AS response
      FROM pages)
"""
