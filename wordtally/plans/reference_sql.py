"""Reference SQL of the batch jobs, for DuckDB over the same tables.

Each constant states, independently of the Spark code, what one job in
``wordtally.plans`` returns; the tests run both and compare the rows.  The
tables are registered as views under their own names.

DuckDB lower-cases with the simple mapping, so two spots adjust it to the
Unicode default mapping Spark uses: ``İ`` becomes ``i`` + combining dot
above, and a capital ``Σ`` that ends a word after a cased letter becomes ``ς``.
"""

# Tokens of the 'ascii' delimiter list (the 32 ASCII punctuation characters)
# plus space, TAB, LF and CR.
_ASCII_TOKEN = r"'[^\t\n\r\x20-\x2f\x3a-\x40\x5b-\x60\x7b-\x7e]+'"

_LOWER = (r"lower(regexp_replace(replace({x}, 'İ', 'i' || chr(775)), "
          r"'([\p{{Lu}}\p{{Ll}}\p{{Lt}}])Σ([^\p{{Lu}}\p{{Ll}}\p{{Lt}}]|$)', '\1ς\2', 'g'))")

_CURRENT = r"""
visible AS (
  SELECT *, regexp_extract(file_path, '[^/]*$') AS source FROM text_lines
  WHERE NOT (starts_with(regexp_extract(file_path, '[^/]*$'), '_')
             OR starts_with(regexp_extract(file_path, '[^/]*$'), '.'))
), newest AS (
  SELECT file_path, max(file_modified_at) AS m FROM visible GROUP BY file_path
), cur AS (
  SELECT DISTINCT v.source, v.file_path, v.file_modified_at, v.line_no, v.text
  FROM visible v JOIN newest n ON v.file_path = n.file_path AND v.file_modified_at = n.m
)"""

_WORDS = _CURRENT + r""", tokens AS (
  SELECT source, file_path, line_no,
         unnest(regexp_extract_all(text, """ + _ASCII_TOKEN + r""")) AS token
  FROM cur
), shaped AS (
  SELECT source, file_path, line_no, """ + _LOWER.format(x="token") + r""" AS word
  FROM tokens
  WHERE length(token) >= 3 AND NOT regexp_full_match(token, '\p{Nd}+')
), words AS (
  SELECT * FROM shaped
  WHERE word NOT IN (SELECT entry FROM stop_entries WHERE list_name = 'english')
)"""

_COUNTS = _WORDS + r""", counts AS (
  SELECT false AS is_total, source, word, CAST(count(*) AS BIGINT) AS cnt
  FROM words GROUP BY source, word
  UNION ALL
  SELECT true, 'all', word, CAST(count(*) AS BIGINT) FROM words GROUP BY word
)"""

_RANKED = _COUNTS + r""", ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY is_total, source
                                    ORDER BY cnt DESC, word) AS BIGINT) AS rnk
  FROM counts
)"""

CURRENT_LINES_SQL = "WITH" + _CURRENT + """
SELECT source, file_path, file_modified_at, line_no, text FROM cur"""

TOKENIZE_LINES_SQL = "WITH" + _WORDS + """
SELECT source, file_path, line_no, word FROM words"""

COUNT_WORDS_SQL = "WITH" + _COUNTS + """
SELECT is_total, source, word, cnt FROM counts"""

COUNT_BY_SOURCE_SQL = "WITH" + _COUNTS + """
SELECT source, word, cnt FROM counts WHERE NOT is_total"""

COUNT_CORPUS_SQL = "WITH" + _COUNTS + """
SELECT word, cnt FROM counts WHERE is_total"""

RANK_WORDS_SQL = "WITH" + _RANKED + """
SELECT is_total, source, word, cnt, rnk FROM ranked"""

TOP_WORDS_SQL = "WITH" + _RANKED + """
SELECT is_total, source, word, cnt, rnk FROM ranked WHERE rnk <= 100"""

TOP_WORDS_LARGE_K_SQL = "WITH" + _RANKED + """
SELECT is_total, source, word, cnt, rnk FROM ranked WHERE rnk <= 5000"""

SORT_COUNTS_SQL = "WITH" + _COUNTS + """
SELECT is_total, source, word, cnt,
       CAST(row_number() OVER (ORDER BY is_total, source, cnt DESC, word) AS BIGINT) AS pos
FROM counts"""

FREQUENCY_REPORT_SQL = "WITH" + _RANKED + r""", top AS (
  SELECT * FROM ranked WHERE rnk <= 100
), first_section AS (
  SELECT is_total, source FROM top ORDER BY is_total, source LIMIT 1
)
SELECT is_total, source, rnk AS pos, rnk || ':' || word || ',' || cnt AS line FROM top
UNION ALL
SELECT is_total, source, CAST(0 AS BIGINT), source FROM top WHERE rnk = 1
UNION ALL
SELECT t.is_total, t.source, CAST(-1 AS BIGINT), repeat('-', 15) FROM top t
WHERE rnk = 1 AND NOT EXISTS (SELECT 1 FROM first_section f
                              WHERE f.is_total = t.is_total AND f.source = t.source)"""

SECTION_SIZES_SQL = "WITH" + _COUNTS + """
SELECT is_total, source, CAST(sum(cnt) AS BIGINT) AS kept_tokens,
       CAST(count(*) AS BIGINT) AS distinct_words
FROM counts GROUP BY is_total, source"""

WORD_SOURCE_SPREAD_SQL = "WITH" + _COUNTS + """
SELECT word, CAST(count(*) FILTER (WHERE NOT is_total) AS BIGINT) AS n_sources,
       CAST(sum(cnt) FILTER (WHERE is_total) AS BIGINT) AS cnt
FROM counts GROUP BY word"""

DISTINCTIVE_WORDS_SQL = "WITH" + _COUNTS + """, spread AS (
  SELECT word, count(*) AS n_sources FROM counts WHERE NOT is_total GROUP BY word
), scored AS (
  SELECT c.source, c.word, c.cnt, s.n_sources,
         c.cnt * ln((SELECT count(DISTINCT source) FROM counts WHERE NOT is_total) / s.n_sources) AS score
  FROM counts c JOIN spread s ON c.word = s.word WHERE NOT c.is_total
)
SELECT *, row_number() OVER (PARTITION BY source ORDER BY round(score, 6) DESC, word) AS rnk
FROM scored QUALIFY rnk <= 100"""

SIMILAR_FILES_SQL = "WITH" + _COUNTS + """, spread AS (
  SELECT word, count(*) AS n_sources FROM counts WHERE NOT is_total GROUP BY word
), scored AS (
  SELECT c.source, c.word,
         c.cnt * ln((SELECT count(DISTINCT source) FROM counts WHERE NOT is_total) / s.n_sources) AS score
  FROM counts c JOIN spread s ON c.word = s.word WHERE NOT c.is_total
), lengths AS (
  SELECT source, sqrt(sum(score * score)) AS length FROM scored GROUP BY source
), pairs AS (
  SELECT a.source, b.source AS similar_source, sum(a.score * b.score) AS product
  FROM scored a JOIN scored b ON a.word = b.word AND a.source <> b.source
  WHERE a.score > 0 GROUP BY ALL
), alike AS (
  SELECT p.source, p.similar_source, p.product / x.length / y.length AS similarity
  FROM pairs p JOIN lengths x ON p.source = x.source JOIN lengths y ON p.similar_source = y.source
)
SELECT *, row_number() OVER (PARTITION BY source ORDER BY round(similarity, 6) DESC, similar_source) AS rnk
FROM alike QUALIFY rnk <= 10"""

WORD_ASSOCIATIONS_SQL = "WITH" + _CURRENT + r""", lines AS (
  SELECT file_path, line_no, regexp_extract_all(text, """ + _ASCII_TOKEN + r""") AS t FROM cur
), tokens AS (
  SELECT file_path, line_no, unnest(t) AS token, unnest(range(len(t))) AS pos FROM lines
), shaped AS (
  SELECT file_path, line_no, pos, """ + _LOWER.format(x="token") + r""" AS word FROM tokens
  WHERE length(token) >= 3 AND NOT regexp_full_match(token, '\p{Nd}+')
), kept AS (
  SELECT *, row_number() OVER (PARTITION BY file_path, line_no ORDER BY pos) AS n FROM shaped
  WHERE word NOT IN (SELECT entry FROM stop_entries WHERE list_name = 'english')
), pairs AS (
  SELECT a.word, b.word AS partner, count(*) AS pairs
  FROM kept a JOIN kept b ON a.file_path = b.file_path AND a.line_no = b.line_no
  WHERE abs(a.n - b.n) <= 5 AND a.word <> b.word GROUP BY ALL
), totals AS (
  SELECT word, sum(pairs) AS n FROM pairs GROUP BY word
)
SELECT p.word, p.partner, p.pairs, CAST(2 * p.pairs AS DOUBLE) / CAST(a.n + b.n AS DOUBLE) AS strength,
       row_number() OVER (PARTITION BY p.word ORDER BY strength DESC, p.partner) AS rnk
FROM pairs p JOIN totals a ON p.word = a.word JOIN totals b ON p.partner = b.word QUALIFY rnk <= 10"""

TOP_PHRASES_SQL = "WITH" + _CURRENT + r""", lines AS (
  SELECT source, regexp_extract_all(text, """ + _ASCII_TOKEN + r""") AS t FROM cur
), pairs AS (
  SELECT source, unnest(list_zip(t[:-2], t[2:])) AS p FROM lines WHERE len(t) > 1
), shaped AS (
  SELECT source, """ + _LOWER.format(x="p[1]") + """ AS first_word, """ + _LOWER.format(x="p[2]") + r""" AS second_word
  FROM pairs WHERE length(p[1]) >= 3 AND length(p[2]) >= 3
    AND NOT regexp_full_match(p[1], '\p{Nd}+') AND NOT regexp_full_match(p[2], '\p{Nd}+')
), kept AS (
  SELECT * FROM shaped
  WHERE first_word NOT IN (SELECT entry FROM stop_entries WHERE list_name = 'english')
    AND second_word NOT IN (SELECT entry FROM stop_entries WHERE list_name = 'english')
), counts AS (
  SELECT false AS is_total, source, first_word, second_word, count(*) AS cnt FROM kept GROUP BY ALL
  UNION ALL
  SELECT true, 'all', first_word, second_word, count(*) FROM kept GROUP BY ALL
)
SELECT *, row_number() OVER (PARTITION BY is_total, source ORDER BY cnt DESC, first_word, second_word) AS rnk
FROM counts QUALIFY rnk <= 100"""

STOP_LIST_AUDIT_SQL = "WITH" + _CURRENT + r""", tokens AS (
  SELECT unnest(regexp_extract_all(text, """ + _ASCII_TOKEN + r""")) AS token FROM cur
), shaped AS (
  SELECT """ + _LOWER.format(x="token") + r""" AS word FROM tokens
  WHERE length(token) >= 3 AND NOT regexp_full_match(token, '\p{Nd}+')
), entries AS (
  SELECT DISTINCT entry FROM stop_entries WHERE list_name = 'english'
)
SELECT e.entry, CAST(count(s.word) AS BIGINT) AS removed
FROM entries e LEFT JOIN shaped s ON s.word = e.entry
GROUP BY e.entry"""

INPUT_ACCOUNTING_SQL = r"""
WITH per_version AS (
  SELECT file_path, file_modified_at, CAST(count(*) AS BIGINT) AS delivered,
         CAST(count(DISTINCT line_no) AS BIGINT) AS n_distinct,
         CAST(count(DISTINCT CASE WHEN text IS NULL THEN line_no END) AS BIGINT) AS null_lines
  FROM text_lines GROUP BY file_path, file_modified_at
), marked AS (
  SELECT *, CASE
      WHEN starts_with(regexp_extract(file_path, '[^/]*$'), '_')
        OR starts_with(regexp_extract(file_path, '[^/]*$'), '.') THEN 'hidden'
      WHEN file_modified_at < max(file_modified_at) OVER (PARTITION BY file_path)
        THEN 'superseded'
      ELSE 'current' END AS status
  FROM per_version
)
SELECT file_path, file_modified_at, status, delivered, delivered - n_distinct AS repeated,
       CASE WHEN status = 'current' THEN n_distinct ELSE 0 END AS used_lines, null_lines
FROM marked"""

SCAN_STOP_WORDS_SQL = """
SELECT DISTINCT entry AS word FROM stop_entries WHERE list_name = 'english'"""

_VALID_STORED = r"""
valid AS (
  SELECT DISTINCT run_id, is_total, source, word, cnt FROM stored_counts
  WHERE cnt IS NOT NULL AND cnt > 0
)"""

MERGE_COUNTS_SQL = "WITH" + _VALID_STORED + """
SELECT is_total, source, word, CAST(sum(cnt) AS BIGINT) AS cnt
FROM valid GROUP BY is_total, source, word"""

VALIDATE_STORED_COUNTS_SQL = r"""
SELECT run_id, is_total, source, word, cnt,
       CASE WHEN cnt IS NULL THEN 'null_count'
            WHEN cnt <= 0 THEN 'non_positive_count'
            ELSE 'repeated_row' END AS reason,
       CAST(count(*) AS BIGINT) AS n_rows
FROM stored_counts
GROUP BY run_id, is_total, source, word, cnt
HAVING cnt IS NULL OR cnt <= 0 OR count(*) > 1"""

CHECK_TOTAL_CONSISTENCY_SQL = "WITH" + _VALID_STORED + """, per_word AS (
  SELECT run_id, word,
         max(cnt) FILTER (WHERE is_total) AS total_cnt,
         CAST(coalesce(sum(cnt) FILTER (WHERE NOT is_total), 0) AS BIGINT) AS file_sum
  FROM valid GROUP BY run_id, word
)
SELECT run_id, word, total_cnt, file_sum FROM per_word
WHERE total_cnt IS NULL OR total_cnt <> file_sum"""

REPORT_FROM_COUNTS_SQL = "WITH" + _VALID_STORED + r""", ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY run_id, is_total, source
                                    ORDER BY cnt DESC, word) AS BIGINT) AS rnk
  FROM valid
), top AS (
  SELECT * FROM ranked WHERE rnk <= 100
), first_section AS (
  SELECT run_id, min(CASE WHEN is_total THEN 1 ELSE 0 END) AS t0,
         arg_min(source, (CASE WHEN is_total THEN 1 ELSE 0 END, source)) AS s0
  FROM top GROUP BY run_id
)
SELECT run_id, is_total, source, rnk AS pos, rnk || ':' || word || ',' || cnt AS line FROM top
UNION ALL
SELECT run_id, is_total, source, CAST(0 AS BIGINT), source FROM top WHERE rnk = 1
UNION ALL
SELECT t.run_id, t.is_total, t.source, CAST(-1 AS BIGINT), repeat('-', 15)
FROM top t JOIN first_section f USING (run_id)
WHERE t.rnk = 1 AND NOT ((CASE WHEN t.is_total THEN 1 ELSE 0 END) = f.t0 AND t.source = f.s0)"""

UPSERT_COUNTS_SQL = "WITH" + _COUNTS + "," + _VALID_STORED + """, unioned AS (
  SELECT is_total, source, word, cnt FROM valid
  UNION ALL
  SELECT is_total, source, word, cnt FROM counts
)
SELECT is_total, source, word, CAST(sum(cnt) AS BIGINT) AS cnt
FROM unioned GROUP BY is_total, source, word"""

TOP_WORDS_CUMULATIVE_SQL = "WITH" + _COUNTS + "," + _VALID_STORED + """, unioned AS (
  SELECT is_total, source, word, cnt FROM valid
  UNION ALL
  SELECT is_total, source, word, cnt FROM counts
), merged AS (
  SELECT is_total, source, word, CAST(sum(cnt) AS BIGINT) AS cnt
  FROM unioned GROUP BY is_total, source, word
), ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY is_total, source
                                    ORDER BY cnt DESC, word) AS BIGINT) AS rnk
  FROM merged
)
SELECT is_total, source, word, cnt, rnk FROM ranked WHERE rnk <= 100"""

REWRITE_COUNT_DELTAS_SQL = r"""
WITH visible AS (
  SELECT DISTINCT file_path, file_modified_at, line_no, text,
         regexp_extract(file_path, '[^/]*$') AS source
  FROM text_lines
  WHERE NOT (starts_with(regexp_extract(file_path, '[^/]*$'), '_')
             OR starts_with(regexp_extract(file_path, '[^/]*$'), '.'))
), versions AS (
  SELECT file_path, file_modified_at,
         row_number() OVER (PARTITION BY file_path ORDER BY file_modified_at DESC) AS v,
         count(*) OVER (PARTITION BY file_path) AS n
  FROM (SELECT DISTINCT file_path, file_modified_at FROM visible)
), signed AS (
  SELECT l.source, l.text, CASE WHEN v.v = 1 THEN 1 ELSE -1 END AS sign
  FROM visible l JOIN versions v USING (file_path, file_modified_at)
  WHERE v.n >= 2 AND v.v <= 2
), tokens AS (
  SELECT source, sign,
         unnest(regexp_extract_all(text, """ + _ASCII_TOKEN + r""")) AS token
  FROM signed
), words AS (
  SELECT source, sign, """ + _LOWER.format(x="token") + r""" AS word FROM tokens
  WHERE length(token) >= 3 AND NOT regexp_full_match(token, '\p{Nd}+')
    AND """ + _LOWER.format(x="token") + r""" NOT IN
        (SELECT entry FROM stop_entries WHERE list_name = 'english')
), deltas AS (
  SELECT false AS is_total, source, word, CAST(sum(sign) AS BIGINT) AS delta
  FROM words GROUP BY source, word
  UNION ALL
  SELECT true, 'all', word, CAST(sum(sign) AS BIGINT) FROM words GROUP BY word
)
SELECT * FROM deltas WHERE delta <> 0"""

SCAN_DELIMITERS_SQL = r"""
SELECT DISTINCT list_name, ch FROM (
  SELECT list_name,
         unnest(regexp_extract_all(
           regexp_replace(line, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '(?s).')) AS ch
  FROM delimiter_lines)"""

DAILY_WORD_COUNTS_SQL = r"""
WITH visible AS (
  SELECT DISTINCT file_path, file_modified_at, line_no, text, ingested_at FROM text_lines
  WHERE NOT (starts_with(regexp_extract(file_path, '[^/]*$'), '_')
             OR starts_with(regexp_extract(file_path, '[^/]*$'), '.'))
), tokens AS (
  SELECT CAST(timezone('UTC', ingested_at) AS DATE) AS day,
         unnest(regexp_extract_all(text, """ + _ASCII_TOKEN + r""")) AS token
  FROM visible
), words AS (
  SELECT day, """ + _LOWER.format(x="token") + r""" AS word FROM tokens
  WHERE length(token) >= 3 AND NOT regexp_full_match(token, '\p{Nd}+')
)
SELECT day, word, CAST(count(*) AS BIGINT) AS cnt FROM words
WHERE word NOT IN (SELECT entry FROM stop_entries WHERE list_name = 'english')
GROUP BY day, word"""

TRENDING_WORDS_SQL = "WITH daily AS (" + DAILY_WORD_COUNTS_SQL + """), days AS (
  SELECT day, sum(cnt) AS total FROM daily GROUP BY day
), risen AS (
  SELECT d.day, d.word, d.cnt, d.cnt / t.total
         - (SELECT coalesce(sum(e.cnt), 0) FROM daily e WHERE e.word = d.word AND e.day < d.day)
         / (SELECT sum(e.total) FROM days e WHERE e.day < d.day) AS rise
  FROM daily d JOIN days t ON d.day = t.day
)
SELECT *, row_number() OVER (PARTITION BY day ORDER BY round(rise, 12) DESC, word) AS rnk
FROM risen WHERE round(rise, 12) > 0 QUALIFY rnk <= 100"""

_COUNT_WORDS = r""", counts AS (
  SELECT false AS is_total, source, word, CAST(count(*) AS BIGINT) AS cnt
  FROM words GROUP BY source, word
  UNION ALL
  SELECT true, 'all', word, CAST(count(*) AS BIGINT) FROM words GROUP BY word
), ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY is_total, source
                                    ORDER BY cnt DESC, word) AS BIGINT) AS rnk
  FROM counts
)"""


def _document_words(section: str) -> str:
    return r"""
docs AS (
  SELECT coalesce(CAST(""" + section + r""" AS VARCHAR), '(null)') AS source, text FROM documents
), tokens AS (
  SELECT source, unnest(regexp_extract_all(text, """ + _ASCII_TOKEN + r""")) AS token FROM docs
), shaped AS (
  SELECT source, """ + _LOWER.format(x="token") + r""" AS word FROM tokens
  WHERE length(token) >= 3 AND NOT regexp_full_match(token, '\p{Nd}+')
), words AS (
  SELECT * FROM shaped
  WHERE word NOT IN (SELECT entry FROM stop_entries WHERE list_name = 'multilingual')
)"""


TOP_WORDS_OF_DOCUMENTS_SQL = "WITH" + _document_words("source") + _COUNT_WORDS + """
SELECT is_total, source, word, cnt, rnk FROM ranked WHERE rnk <= 100"""

TOP_WORDS_BY_LANGUAGE_SQL = "WITH" + _document_words("lang") + _COUNT_WORDS + """
SELECT is_total, source, word, cnt, rnk FROM ranked WHERE rnk <= 100"""

TOP_WORDS_BY_FILE_PATH_SQL = "WITH" + _CURRENT + r""", tokens AS (
  SELECT file_path AS source,
         unnest(regexp_extract_all(text, """ + _ASCII_TOKEN + r""")) AS token
  FROM cur
), shaped AS (
  SELECT source, """ + _LOWER.format(x="token") + r""" AS word FROM tokens
  WHERE length(token) >= 3 AND NOT regexp_full_match(token, '\p{Nd}+')
), words AS (
  SELECT * FROM shaped
  WHERE word NOT IN (SELECT entry FROM stop_entries WHERE list_name = 'english')
)""" + _COUNT_WORDS + """
SELECT is_total, source, word, cnt, rnk FROM ranked WHERE rnk <= 100"""

# Tokens of the 'unicode' delimiter list: typographic quotes, guillemets,
# dashes, ellipsis, inverted marks, six ASCII marks and the no-break space.
_UNICODE_TOKEN = (r"'[^\t\n\r\x20\x{201C}\x{201D}\x{2018}\x{2019}\x{AB}\x{BB}\x{2014}"
                  r"\x{2013}\x{2026}\x{BF}\x{A1}\x2c\x2e\x3b\x3a\x21\x3f\x{A0}]+'")

TOP_WORDS_OPTIONS_SQL = "WITH" + _CURRENT + r""", tokens AS (
  SELECT source, unnest(regexp_extract_all(text, """ + _UNICODE_TOKEN + r""")) AS token
  FROM cur
), words AS (
  SELECT source, token AS word FROM tokens
  WHERE """ + _LOWER.format(x="token") + r""" NOT IN
        (SELECT entry FROM stop_entries WHERE list_name = 'minimal')
)""" + _COUNT_WORDS + """
SELECT is_total, source, word, cnt, rnk FROM ranked WHERE rnk <= 20"""

SPELLING_VARIANTS_SQL = "WITH" + _COUNTS + """, v AS (
  SELECT word, cnt FROM counts WHERE is_total
), places AS (
  SELECT word, cnt, unnest(range(1, length(word) + 1)) AS i FROM v
), dropped AS (
  SELECT word, cnt, i, substr(word, 1, i - 1) || substr(word, i + 1) AS rest FROM places
), near AS (
  SELECT a.word, b.word AS other FROM dropped a JOIN dropped b ON a.rest = b.rest AND a.i = b.i AND a.word <> b.word
  UNION SELECT word, rest FROM dropped
  UNION SELECT rest, word FROM dropped
  UNION SELECT word, substr(word, 1, i - 1) || substr(word, i + 1, 1) || substr(word, i, 1) || substr(word, i + 2)
        FROM places WHERE i < length(word)
)
SELECT a.word, a.cnt, b.word AS suggestion, b.cnt AS suggestion_cnt
FROM near JOIN v a ON near.word = a.word JOIN v b ON near.other = b.word
WHERE a.word <> b.word AND b.cnt >= 10 * a.cnt
QUALIFY row_number() OVER (PARTITION BY a.word ORDER BY b.cnt DESC, b.word) = 1"""

SEARCH_FILES_SQL = "WITH" + _COUNTS + r""", t AS (
  SELECT source, word, cnt FROM counts WHERE NOT is_total
), lengths AS (
  SELECT source, sum(cnt) AS len FROM t GROUP BY source
), spread AS (
  SELECT word, count(*) AS df FROM t GROUP BY word
), tokens_of_names AS (
  SELECT source AS request, unnest(regexp_extract_all(source, """ + _ASCII_TOKEN + r""")) AS token
  FROM (SELECT DISTINCT source FROM cur)
), requests AS (
  SELECT DISTINCT request, """ + _LOWER.format(x="token") + r""" AS word FROM tokens_of_names
  WHERE length(token) >= 3 AND NOT regexp_full_match(token, '\p{Nd}+')
), scores AS (
  SELECT request, source, sum(
    ln(1 + ((SELECT count(*) FROM lengths) - df + 0.5) / (df + 0.5)) * 2.2 * cnt
    / (cnt + 1.2 * (0.25 + 0.75 * len / (SELECT avg(len) FROM lengths)))) AS score
  FROM requests JOIN t USING (word) JOIN spread USING (word) JOIN lengths USING (source)
  WHERE word NOT IN (SELECT entry FROM stop_entries WHERE list_name = 'english')
  GROUP BY request, source
)
SELECT request, source, score,
       row_number() OVER (PARTITION BY request ORDER BY round(score, 6) DESC, source) AS rnk
FROM scores QUALIFY rnk <= 10"""
