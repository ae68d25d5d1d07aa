"""The results of the jobs in `research_signals.jobs`, stated as DuckDB SQL.

Each constant computes, over the tables registered as views under their own
names (feed_pages, paper_records, repo_records, doc_snapshots), what the job of
the same name returns. They are independent statements of the same rules and
are used to check the Spark jobs. Calendar values are taken in UTC, and
windows are whole hours, so the session time zone never changes a result.
"""

from __future__ import annotations

from research_signals import presets


def _q(s: str) -> str:
    return "'" + s.replace("'", "''") + "'"


def _any_contains(text: str, keywords: list[str]) -> str:
    return "(" + " OR ".join(f"contains({text}, {_q(k.lower())})" for k in keywords) + ")"


def _word_regex(keywords: list[str]) -> str:
    meta = set("\\.^$|?*+()[]{}")
    alts = "|".join("".join("\\" + c if c in meta else c for c in k.lower()) for k in keywords)
    return r"(?:^|[^\p{L}\p{Nd}_])(?:" + alts + r")(?:[^\p{L}\p{Nd}_]|$)"


SEARCHABLE = ("lower(concat_ws(' ', coalesce(title, ''), coalesce(body_text, ''), "
              "coalesce(array_to_string(tags, ' '), '')))")
ANALYSIS = "lower(concat_ws(' ', coalesce(title, ''), coalesce(body_text, ''), coalesce(source, '')))"
FLAGS = ", ".join(
    f"coalesce(regexp_matches({ANALYSIS}, {_q(_word_regex(kws))}), false) AS is_{t}"
    for t, kws in presets.TOPIC_KEYWORDS.items())
UTC = "AT TIME ZONE 'UTC'"
DOC_COLS = ("source, source_id, doc_id, title, body_text, authors, tags, url, published_at, "
            "updated_at, language, stars, ingested_at")
SOURCE_ID = "coalesce(regexp_extract(id, 'abs/(.+)', 1, 's'), '')"
_SPACE = r"[\t\n\x0b\x0c\r\x1c-\x1f \x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"


def _strip(x: str) -> str:
    """Remove outer Unicode white space, as Python's str.strip does."""
    return f"regexp_replace({x}, '^{_SPACE}+|{_SPACE}+$', '', 'g')"

PAPERS_TO_DOCUMENTS = f"""
SELECT source, {SOURCE_ID} AS source_id, 'arxiv:' || {SOURCE_ID} AS doc_id, title, abstract AS body_text,
       authors, categories AS tags, id AS url, published_ts AS published_at, updated_ts AS updated_at,
       CAST(NULL AS VARCHAR) AS language, CAST(NULL AS BIGINT) AS stars, ingested_at
FROM paper_records
"""

REPOS_TO_DOCUMENTS = """
SELECT source, id AS source_id, 'github:' || id AS doc_id, repo_name AS title, description AS body_text,
       CAST(NULL AS VARCHAR[]) AS authors, topics AS tags, html_url AS url, created_at_ts AS published_at,
       updated_at_ts AS updated_at, language, stargazers_count AS stars, ingested_at
FROM repo_records
"""

_CONFORMED = f"({PAPERS_TO_DOCUMENTS} UNION ALL {REPOS_TO_DOCUMENTS})"

_CLEAN_TEMPLATE = """
SELECT source, source_id, doc_id, nullif(trim(title, ' '), '') AS title,
       nullif(trim(body_text, ' '), '') AS body_text, authors, tags, url, published_at, updated_at,
       language, stars, ingested_at
FROM {src} d
WHERE coalesce(nullif(trim(title, ' '), ''), nullif(trim(body_text, ' '), '')) IS NOT NULL
"""

BUILD_DOCUMENTS = _CLEAN_TEMPLATE.format(src=_CONFORMED)
CLEAN_DOCUMENTS = _CLEAN_TEMPLATE.format(src="doc_snapshots")

EXTRACT_PAPER_ID = f"""
SELECT id, {SOURCE_ID} AS source_id, 'arxiv:' || {SOURCE_ID} AS doc_id
FROM (SELECT DISTINCT id FROM paper_records)
"""

CLEANING_REPORT = f"""
WITH c AS (
  SELECT source, coalesce(nullif(trim(title, ' '), ''), nullif(trim(body_text, ' '), '')) IS NOT NULL AS keep
  FROM {_CONFORMED}
), s AS (
  SELECT source, count(*)::BIGINT AS rows_before, count_if(keep)::BIGINT AS rows_after FROM c GROUP BY source
)
SELECT source, rows_before, rows_after FROM s
UNION ALL
SELECT NULL, coalesce(sum(rows_before), 0)::BIGINT, coalesce(sum(rows_after), 0)::BIGINT FROM s
"""

COUNT_TOTAL = "SELECT count(*)::BIGINT AS n_rows FROM doc_snapshots"
COUNT_BY_SOURCE = "SELECT source, count(*)::BIGINT AS n_rows FROM doc_snapshots GROUP BY source"
VALIDATE_WRITTEN = """
SELECT source, count(*)::BIGINT AS n_rows FROM doc_snapshots GROUP BY source
UNION ALL SELECT NULL, count(*)::BIGINT FROM doc_snapshots
"""
PREVIEW = """
SELECT source, doc_id, title FROM doc_snapshots
ORDER BY source ASC NULLS FIRST, doc_id ASC NULLS FIRST, title ASC NULLS FIRST LIMIT 5
"""

SEARCHABLE_TEXT = f"SELECT source, doc_id, {SEARCHABLE} AS searchable_text FROM doc_snapshots"
ANALYSIS_TEXT = f"SELECT doc_id, {ANALYSIS} AS analysis_text FROM doc_snapshots"


def _filter_sql(keywords: list[str], cols: str = "source, doc_id, title") -> str:
    return f"SELECT {cols} FROM doc_snapshots WHERE {_any_contains(SEARCHABLE, keywords)}"


KEYWORD_FILTER = _filter_sql(["RAG", "judge model", "tool use", "Ａgent"])
AI_FILTER = _filter_sql(presets.AI_KEYWORDS)
FOCUS_FILTER = _filter_sql(presets.FOCUS_KEYWORDS)
PUBLISH_AI_SUBSET = _filter_sql(presets.AI_KEYWORDS, DOC_COLS)
PUBLISH_FOCUS_SUBSET = _filter_sql(presets.FOCUS_KEYWORDS, DOC_COLS)

_HITS = ", ".join(f"contains({SEARCHABLE}, {_q(k)})::INT AS h{i}" for i, k in enumerate(presets.FOCUS_KEYWORDS))
_NHITS = " + ".join(f"h{i}" for i in range(len(presets.FOCUS_KEYWORDS)))
KEYWORD_HIT_COUNTS = f"""
WITH h AS (SELECT {_HITS} FROM doc_snapshots), t AS (SELECT *, {_NHITS} AS n FROM h)
""" + " UNION ALL ".join(
    f"SELECT {_q(k)} AS keyword, coalesce(sum(h{i}), 0)::BIGINT AS n_rows, "
    f"count_if(h{i} = 1 AND n = 1)::BIGINT AS only_hit FROM t"
    for i, k in enumerate(presets.FOCUS_KEYWORDS))

FOCUS_COUNTS_BY_SOURCE = f"""
WITH d AS ({BUILD_DOCUMENTS})
SELECT source, count(*)::BIGINT AS n_docs FROM d WHERE {_any_contains(SEARCHABLE, presets.FOCUS_KEYWORDS)}
GROUP BY source
"""

_PAPER_TEXT = ("lower(concat_ws(' ', coalesce(title, ''), coalesce(abstract, ''), "
               "coalesce(array_to_string(authors, ' '), ''), coalesce(array_to_string(categories, ' '), '')))")
SEARCH_PAPERS = f"""
SELECT id, title, categories, ingested_at FROM paper_records
WHERE coalesce(list_has_any(categories, {['cs.AI', 'cs.LG']}), false)
   OR {_any_contains(_PAPER_TEXT, presets.WATCHED_PAPER_TERMS)}
"""

_REPO_TEXT = ("lower(concat_ws(' ', coalesce(repo_name, ''), coalesce(description, ''), "
              "coalesce(array_to_string(topics, ' '), '')))")
_GROUPS = " + ".join(
    "(" + " AND ".join(f"contains({_REPO_TEXT}, {_q(t)})" for t in g) + ")::INT"
    for g in presets.WATCHED_REPO_GROUPS)
SEARCH_REPOS = f"""
SELECT id, full_name, ingested_at, matched_groups FROM (
  SELECT id, full_name, ingested_at, ({_GROUPS})::INT AS matched_groups FROM repo_records)
WHERE matched_groups > 0
"""

TOPIC_FLAGS = f"SELECT doc_id, {FLAGS} FROM doc_snapshots"
_TOPICS = list(presets.TOPIC_KEYWORDS)
_TAGS = ("list_filter([" + ", ".join(f"CASE WHEN is_{t} THEN {_q(t)} END" for t in _TOPICS)
         + "], lambda x: x IS NOT NULL)")
TOPIC_TAGS = f"SELECT doc_id, {_TAGS} AS topic_tags FROM ({TOPIC_FLAGS.replace('SELECT doc_id,', 'SELECT *,')})"
TAG_DOCUMENTS = (f"SELECT {DOC_COLS}, {ANALYSIS} AS analysis_text, "
                 + ", ".join(f"is_{t}" for t in _TOPICS) + f", {_TAGS} AS topic_tags "
                 f"FROM (SELECT *, {FLAGS} FROM doc_snapshots)")

_LONG = " UNION ALL ".join(
    f"SELECT source, doc_id, published_at, {_q(t)} AS topic FROM f WHERE is_{t}" for t in _TOPICS)
_F = f"f AS (SELECT source, doc_id, published_at, {FLAGS} FROM doc_snapshots)"
TOPIC_COUNTS_BY_SOURCE = f"""
WITH {_F}, l AS ({_LONG}),
g AS (SELECT s.source, t.topic FROM (SELECT DISTINCT source FROM doc_snapshots) s,
      (SELECT unnest({_TOPICS}) AS topic) t)
SELECT g.source, g.topic, count(l.doc_id)::BIGINT AS n_rows, count(DISTINCT l.doc_id)::BIGINT AS n_docs
FROM g LEFT JOIN l ON g.source IS NOT DISTINCT FROM l.source AND g.topic = l.topic
GROUP BY g.source, g.topic
"""

_PAIRS = [(a, b) for i, a in enumerate(_TOPICS) for b in _TOPICS[i + 1:]]
TOPIC_COOCCURRENCE = f"WITH {_F}, a AS (SELECT count_if(" + " AND ".join(f"is_{t}" for t in _TOPICS) + \
    ")::BIGINT AS n3 FROM f) " + " UNION ALL ".join(
        f"SELECT {_q(a)} AS topic_a, {_q(b)} AS topic_b, (SELECT count_if(is_{a} AND is_{b}) FROM f)::BIGINT "
        f"AS n_rows, (SELECT n3 FROM a) AS n_all_three" for a, b in _PAIRS)

MATCHER_DISAGREEMENT = f"""
WITH x AS (SELECT source, {_any_contains(SEARCHABLE, presets.FOCUS_KEYWORDS)} AS f,
                  ({' OR '.join(f'is_{t}' for t in _TOPICS)}) AS t
           FROM (SELECT *, {FLAGS} FROM doc_snapshots))
SELECT source, count_if(f AND t)::BIGINT AS n_both, count_if(f AND NOT t)::BIGINT AS n_filter_only,
       count_if(NOT f AND t)::BIGINT AS n_tags_only, count_if(NOT f AND NOT t)::BIGINT AS n_neither
FROM x GROUP BY source
"""

WEEKLY_TOPIC_TREND = f"""
WITH {_F}, l AS ({_LONG})
SELECT CAST(date_trunc('week', published_at {UTC}) AS DATE) AS week_start, topic,
       count(DISTINCT doc_id)::BIGINT AS n_docs
FROM l WHERE published_at IS NOT NULL GROUP BY 1, 2
"""

TOPIC_MOMENTUM = f"""
WITH {_F}, l AS ({_LONG}), r AS (SELECT max(published_at) AS ref FROM doc_snapshots),
c AS (
  SELECT topic,
    count(DISTINCT CASE WHEN published_at > ref - INTERVAL 672 HOUR AND published_at <= ref THEN doc_id END) AS rc,
    count(DISTINCT CASE WHEN published_at > ref - INTERVAL 1344 HOUR AND published_at <= ref - INTERVAL 672 HOUR
                        THEN doc_id END) AS pc
  FROM l, r GROUP BY topic)
SELECT t.topic, coalesce(rc, 0)::BIGINT AS recent_docs, coalesce(pc, 0)::BIGINT AS prior_docs,
       CASE WHEN coalesce(pc, 0) = 0 THEN NULL ELSE (coalesce(rc, 0) - pc)::DOUBLE / pc END AS growth
FROM (SELECT unnest({_TOPICS}) AS topic) t LEFT JOIN c USING (topic)
"""

DOC_ID_COLLISIONS = """
SELECT doc_id, count(*)::BIGINT AS n_rows, count(DISTINCT url)::BIGINT AS n_urls,
       count(DISTINCT ingested_at)::BIGINT AS n_ingests
FROM doc_snapshots GROUP BY doc_id HAVING count(*) >= 2
"""

_KEYED = f"""k AS (
  SELECT *, regexp_replace(sid, 'v[0-9]+$', '') AS base_id,
         coalesce(TRY_CAST(regexp_extract(sid, 'v([0-9]+)$', 1) AS INTEGER), 0) AS version
  FROM (SELECT *, {SOURCE_ID} AS sid FROM paper_records) WHERE sid <> '')"""

PAPER_VERSION_HISTORY = f"""
WITH {_KEYED}, v AS (SELECT base_id, version, min(ingested_at) AS first_at FROM k GROUP BY 1, 2)
SELECT base_id, list_sort(list(version)) AS versions, min(first_at) AS first_seen,
       arg_max(first_at, version) AS latest_version_seen
FROM v GROUP BY base_id HAVING count(*) >= 2
"""

PAPERS_PER_MONTH = f"""
WITH {_KEYED}, p AS (
  SELECT base_id, min(published_ts) AS fp, count(DISTINCT version) AS nv FROM k
  WHERE published_ts IS NOT NULL GROUP BY base_id)
SELECT CAST(date_trunc('month', fp {UTC}) AS DATE) AS month, count(*)::BIGINT AS n_papers,
       count_if(nv > 1)::BIGINT AS n_revised
FROM p GROUP BY 1
"""

CATEGORY_COUNTS = """
SELECT category, count(DISTINCT CASE WHEN id <> '' THEN id END)::BIGINT AS n_papers
FROM (SELECT id, unnest(categories) AS category FROM paper_records) WHERE category IS NOT NULL
GROUP BY category
"""

CATEGORY_TREND_MONTHLY = f"""
SELECT CAST(date_trunc('month', published_ts {UTC}) AS DATE) AS month, category,
       count(DISTINCT id)::BIGINT AS n_papers
FROM (SELECT id, published_ts, unnest(categories) AS category FROM paper_records
      WHERE published_ts IS NOT NULL AND id <> '')
WHERE category IS NOT NULL AND category <> '' GROUP BY 1, 2
"""

INGEST_LATENCY = f"""
WITH p AS (SELECT id, min(ingested_at) AS fs, min(published_ts) AS pub FROM paper_records
           WHERE id <> '' GROUP BY id HAVING min(published_ts) IS NOT NULL)
SELECT CAST(date_trunc('month', fs {UTC}) AS DATE) AS month, count(*)::BIGINT AS n_papers,
       avg((epoch_us(fs) - epoch_us(pub)) / 3600e6) AS avg_lag_hours,
       max((epoch_us(fs) - epoch_us(pub)) / 3600e6) AS max_lag_hours
FROM p GROUP BY 1
"""

def _authors(src: str) -> str:
    """CTE `a`: one row per row of `src` and author, stripped, '' and NULL left out."""
    return (f"a AS (SELECT * FROM (SELECT *, {_strip('author_raw')} AS author "
            f"FROM (SELECT *, unnest(authors) AS author_raw FROM {src})) "
            "WHERE author IS NOT NULL AND author <> '')")

AUTHOR_PAPER_COUNTS = f"""
WITH {_KEYED}, {_authors('k')}
SELECT author, count(DISTINCT base_id)::BIGINT AS n_papers, min(ingested_at) AS first_seen
FROM a GROUP BY author
"""

TOP_AUTHORS = f"""
WITH c AS ({AUTHOR_PAPER_COUNTS})
SELECT CAST(row_number() OVER (ORDER BY n_papers DESC, author) AS INTEGER) AS rank, author, n_papers
FROM c ORDER BY n_papers DESC, author LIMIT 10
"""

COAUTHOR_PAIRS = f"""
WITH {_KEYED}, r AS (SELECT row_number() OVER () AS rid, * FROM k), {_authors('r')},
d AS (SELECT DISTINCT rid, base_id, author FROM a)
SELECT x.author AS author_a, y.author AS author_b, count(DISTINCT x.base_id)::BIGINT AS n_papers
FROM d x JOIN d y ON x.rid = y.rid AND x.author < y.author
GROUP BY 1, 2 HAVING count(DISTINCT x.base_id) >= 2
"""

NEW_AUTHORS_BY_MONTH = f"""
WITH {_authors('paper_records')}, f AS (SELECT author, min(ingested_at) AS fa FROM a GROUP BY author)
SELECT CAST(date_trunc('month', fa {UTC}) AS DATE) AS month, count(*)::BIGINT AS n_new_authors FROM f GROUP BY 1
"""

REPO_RENAMES = """
WITH n AS (SELECT DISTINCT id, full_name FROM repo_records WHERE id <> '' AND full_name IS NOT NULL)
SELECT id, count(*)::BIGINT AS n_names, list_sort(list(full_name)) AS names FROM n
GROUP BY id HAVING count(*) >= 2
"""

REPO_STAR_MOMENTUM = """
WITH r AS (SELECT * FROM repo_records WHERE id <> '' AND stargazers_count IS NOT NULL),
b AS (SELECT id, min(ingested_at) AS first_at, max(ingested_at) AS last_at, count(*)::BIGINT AS n_snapshots
      FROM r GROUP BY id),
s AS (SELECT b.id, first_at, last_at, n_snapshots,
  (SELECT max(stargazers_count) FROM r WHERE r.id = b.id AND r.ingested_at = first_at) AS first_stars,
  (SELECT max(stargazers_count) FROM r WHERE r.id = b.id AND r.ingested_at = last_at) AS last_stars FROM b)
SELECT id, first_at, last_at, first_stars, last_stars, last_stars - first_stars AS star_gain, n_snapshots FROM s
"""

DAILY_REPO_STARS = f"""
SELECT id, CAST(ingested_at {UTC} AS DATE) AS day, max(stargazers_count) AS max_stars,
       count(*)::BIGINT AS n_snapshots
FROM repo_records WHERE id <> '' GROUP BY 1, 2
"""

LANGUAGE_COUNTS = """
SELECT language, count(DISTINCT CASE WHEN id <> '' THEN id END)::BIGINT AS n_repos, count(*)::BIGINT AS n_rows
FROM repo_records GROUP BY language
"""

REPO_TOPIC_COUNTS = """
SELECT topic, count(DISTINCT CASE WHEN id <> '' THEN id END)::BIGINT AS n_repos
FROM (SELECT id, lower(unnest(topics)) AS topic FROM repo_records)
WHERE topic IS NOT NULL AND topic <> '' GROUP BY topic
"""

TRENDING_REPOS = """
WITH ref AS (SELECT max(ingested_at) AS ref FROM repo_records),
r AS (SELECT * FROM repo_records WHERE id <> '' AND stargazers_count IS NOT NULL),
n AS (SELECT id, max(ingested_at) AS t_now FROM r GROUP BY id),
ns AS (SELECT n.id, t_now, max(stargazers_count) AS s_now FROM n JOIN r ON r.id = n.id AND r.ingested_at = t_now
       GROUP BY n.id, t_now),
nn AS (SELECT ns.id, s_now, max(full_name) AS full_name FROM ns JOIN r ON r.id = ns.id
       AND r.ingested_at = t_now AND r.stargazers_count = s_now GROUP BY ns.id, s_now),
t AS (SELECT id, max(ingested_at) AS t_then FROM r, ref WHERE ingested_at <= ref - INTERVAL 168 HOUR GROUP BY id),
ts AS (SELECT t.id, max(stargazers_count) AS s_then FROM t JOIN r ON r.id = t.id AND r.ingested_at = t_then
       GROUP BY t.id)
SELECT CAST(row_number() OVER (ORDER BY s_now - s_then DESC, id) AS INTEGER) AS rank, id, full_name,
       s_now - s_then AS star_gain, s_now AS now_stars
FROM nn JOIN ts USING (id) ORDER BY star_gain DESC, id LIMIT 20
"""

DUPLICATE_ROW_REPORT = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, (SELECT count(*) FROM {t})::BIGINT AS n_rows, "
    f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {t}))::BIGINT AS n_distinct, "
    f"((SELECT count(*) FROM {t}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})))::BIGINT AS n_repeated"
    for t in ["feed_pages", "paper_records", "repo_records", "doc_snapshots"])

_ISO = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:?\d{2})$"


def _ts_fail(table: str, col: str) -> str:
    readable = f"(regexp_matches({col}, {_q(_ISO)}) AND TRY_CAST({col} AS TIMESTAMPTZ) IS NOT NULL)"
    return (f"SELECT '{table}' AS table_name, '{col}' AS column_name, count_if({col} = '')::BIGINT AS n_empty, "
            f"count_if({col} <> '' AND NOT {readable})::BIGINT AS n_unreadable, "
            f"count_if({col} IS NULL)::BIGINT AS n_null FROM {table}")


TIMESTAMP_PARSE_FAILURES = " UNION ALL ".join([
    _ts_fail("paper_records", "published"), _ts_fail("paper_records", "updated"),
    _ts_fail("repo_records", "created_at"), _ts_fail("repo_records", "updated_at")])

VALIDATE_RAW_RECORDS = f"""
SELECT 'paper_no_source_id' AS rule, count_if({SOURCE_ID} = '')::BIGINT AS n_violations,
       count(*)::BIGINT AS n_rows FROM paper_records
UNION ALL SELECT 'paper_no_text', count_if(coalesce(trim(title, ' '), '') = '' AND coalesce(trim(abstract, ' '), '') = ''),
       count(*) FROM paper_records
UNION ALL SELECT 'paper_bad_published', count_if(published <> '' AND published_ts IS NULL), count(*) FROM paper_records
UNION ALL SELECT 'repo_no_id', count_if(coalesce(id, '') = ''), count(*) FROM repo_records
UNION ALL SELECT 'repo_no_text', count_if(coalesce(trim(repo_name, ' '), '') = '' AND
       coalesce(trim(description, ' '), '') = ''), count(*) FROM repo_records
UNION ALL SELECT 'repo_bad_counts', count_if(stargazers_count IS NULL OR stargazers_count < 0 OR forks_count IS NULL
       OR forks_count < 0 OR open_issues_count IS NULL OR open_issues_count < 0), count(*) FROM repo_records
UNION ALL SELECT 'repo_bad_created', count_if(created_at <> '' AND created_at_ts IS NULL), count(*) FROM repo_records
"""

SOURCE_FRESHNESS = """
SELECT 'arxiv' AS source, count(*)::BIGINT AS n_rows, count(DISTINCT ingested_at)::BIGINT AS n_runs,
       max(ingested_at) AS last_ingested_at, max(published_ts) AS newest_item_at FROM paper_records
UNION ALL
SELECT 'github', count(*)::BIGINT, count(DISTINCT ingested_at)::BIGINT, max(ingested_at), max(updated_at_ts)
FROM repo_records
"""

SCAN_PARQUET = f"SELECT {DOC_COLS} FROM doc_snapshots"
SINK_PARQUET = SCAN_PARQUET
SINK_RAW_SNAPSHOT = "SELECT * FROM paper_records"
UNION_SOURCES = f"SELECT * FROM {_CONFORMED}"
NORMALIZE_TEXT = """
SELECT source, source_id, doc_id, nullif(trim(title, ' '), '') AS title,
       nullif(trim(body_text, ' '), '') AS body_text, authors, tags, url, published_at, updated_at,
       language, stars, ingested_at
FROM doc_snapshots
"""
DROP_EMPTY_DOCUMENTS = f"SELECT {DOC_COLS} FROM doc_snapshots WHERE coalesce(title, body_text) IS NOT NULL"

_MONTH_LONG = " UNION ALL ".join(
    f"SELECT month, doc_id, {_q(t)} AS topic, is_{t} AS flag FROM f" for t in _TOPICS)
TOPIC_SHARE_MONTHLY = f"""
WITH f AS (SELECT doc_id, CAST(date_trunc('month', published_at {UTC}) AS DATE) AS month, {FLAGS}
           FROM doc_snapshots WHERE published_at IS NOT NULL),
l AS ({_MONTH_LONG}),
c AS (SELECT month, topic, count(DISTINCT CASE WHEN flag THEN doc_id END)::BIGINT AS n_docs,
             count(DISTINCT doc_id)::BIGINT AS n_all_docs FROM l GROUP BY 1, 2)
SELECT month, topic, n_docs, n_all_docs, n_docs::DOUBLE / n_all_docs AS share FROM c
"""

_PAPER_TOPICS = " UNION ALL ".join(
    f"SELECT author, base_id, {_q(t)} AS topic FROM a WHERE is_{t}" for t in _TOPICS)
AUTHOR_TOPIC_PROFILE = f"""
WITH {_KEYED}, t AS (SELECT base_id, authors, {FLAGS}
                     FROM (SELECT base_id, authors, title, abstract AS body_text, source FROM k)),
{_authors('t')},
tot AS (SELECT author, count(DISTINCT base_id) AS n_total FROM a GROUP BY author),
p AS (SELECT author, topic, count(DISTINCT base_id)::BIGINT AS n_papers FROM ({_PAPER_TOPICS}) GROUP BY 1, 2)
SELECT p.author, topic, n_papers, n_papers::DOUBLE / n_total AS share FROM p JOIN tot USING (author)
"""

REPO_LANGUAGE_MOMENTUM = """
WITH ref AS (SELECT max(ingested_at) AS ref FROM repo_records),
r AS (SELECT * FROM repo_records WHERE id <> '' AND stargazers_count IS NOT NULL),
n AS (SELECT id, max(ingested_at) AS t_now FROM r GROUP BY id),
ns AS (SELECT n.id, t_now, max(stargazers_count) AS s_now FROM n JOIN r ON r.id = n.id AND r.ingested_at = t_now
       GROUP BY n.id, t_now),
nn AS (SELECT ns.id, t_now, s_now, max(full_name) AS name_now FROM ns JOIN r ON r.id = ns.id
       AND r.ingested_at = t_now AND r.stargazers_count = s_now GROUP BY ns.id, t_now, s_now),
nl AS (SELECT nn.id, s_now, max(language) AS language FROM nn JOIN r ON r.id = nn.id AND r.ingested_at = t_now
       AND r.stargazers_count = s_now AND r.full_name IS NOT DISTINCT FROM name_now GROUP BY nn.id, s_now),
t AS (SELECT id, max(ingested_at) AS t_then FROM r, ref WHERE ingested_at <= ref - INTERVAL 672 HOUR GROUP BY id),
ts AS (SELECT t.id, max(stargazers_count) AS s_then FROM t JOIN r ON r.id = t.id AND r.ingested_at = t_then
       GROUP BY t.id)
SELECT language, count(*)::BIGINT AS n_repos, sum(s_now - s_then)::BIGINT AS star_gain,
       avg(s_now - s_then) AS avg_gain
FROM nl JOIN ts USING (id) GROUP BY language
"""

NEWEST_PAPERS = """
WITH p AS (SELECT id, max(published_ts) AS published_ts FROM paper_records WHERE id <> '' GROUP BY id),
t AS (
  SELECT id, title FROM (
    SELECT id, title, row_number() OVER (PARTITION BY id ORDER BY ingested_at DESC NULLS LAST,
                                         title DESC NULLS LAST) AS rn
    FROM paper_records WHERE id <> '') WHERE rn = 1)
SELECT CAST(row_number() OVER (ORDER BY published_ts DESC NULLS LAST, id) AS INTEGER) AS rank, id, title,
       published_ts
FROM p JOIN t USING (id) ORDER BY published_ts DESC NULLS LAST, id LIMIT 25
"""

RECENTLY_UPDATED_REPOS = """
WITH p AS (SELECT id, max(updated_at_ts) AS updated_at_ts FROM repo_records WHERE id <> '' GROUP BY id),
t AS (
  SELECT id, full_name FROM (
    SELECT id, full_name, row_number() OVER (PARTITION BY id ORDER BY ingested_at DESC NULLS LAST,
                                             full_name DESC NULLS LAST) AS rn
    FROM repo_records WHERE id <> '') WHERE rn = 1)
SELECT CAST(row_number() OVER (ORDER BY updated_at_ts DESC NULLS LAST, id) AS INTEGER) AS rank, id, full_name,
       updated_at_ts
FROM p JOIN t USING (id) ORDER BY updated_at_ts DESC NULLS LAST, id LIMIT 30
"""

REPO_LATEST_SNAPSHOT = """
SELECT id, full_name, stargazers_count, forks_count, open_issues_count, language, ingested_at, n_snapshots
FROM (
  SELECT *, count(*) OVER (PARTITION BY id) AS n_snapshots,
         row_number() OVER (PARTITION BY id ORDER BY ingested_at DESC NULLS LAST, stargazers_count DESC NULLS LAST,
                            full_name DESC NULLS LAST, forks_count DESC NULLS LAST,
                            open_issues_count DESC NULLS LAST, language DESC NULLS LAST) AS rn
  FROM repo_records WHERE id <> '')
WHERE rn = 1
"""

PAPER_LATEST_VERSION = f"""
WITH {_KEYED}
SELECT base_id, version, id, title, ingested_at, n_versions FROM (
  SELECT base_id, version, id, title, ingested_at,
         count(DISTINCT version) OVER (PARTITION BY base_id) AS n_versions,
         row_number() OVER (PARTITION BY base_id ORDER BY version DESC, ingested_at DESC NULLS LAST,
                            id DESC NULLS LAST, title DESC NULLS LAST) AS rn
  FROM k)
WHERE rn = 1
"""

ARCHIVE_PAYLOADS = f"""
SELECT DISTINCT source, payload_id, payload, fetched_at, CAST(fetched_at {UTC} AS DATE) AS fetch_date
FROM feed_pages
"""

STREAM_DEDUPE_PAYLOADS = "SELECT DISTINCT payload_id, source, fetched_at FROM feed_pages"

STREAM_DAILY_REPO_STARS = DAILY_REPO_STARS

STREAM_REPO_LATEST = """
WITH r AS (SELECT * FROM repo_records WHERE id <> ''),
l AS (SELECT id, max(ingested_at) AS last_at, count(*)::BIGINT AS n_snapshots FROM r GROUP BY id)
SELECT l.id, last_at, max(r.stargazers_count) AS stars, n_snapshots
FROM l JOIN r ON r.id = l.id AND r.ingested_at = l.last_at GROUP BY l.id, last_at, n_snapshots
"""

_HOUR_LONG = " UNION ALL ".join(f"SELECT h, {_q(t)} AS topic FROM f WHERE is_{t}" for t in _TOPICS)
STREAM_TOPIC_COUNTS_HOURLY = f"""
WITH f AS (SELECT timezone('UTC', date_trunc('hour', ingested_at {UTC})) AS h, {FLAGS} FROM doc_snapshots)
SELECT h AS window_start, topic, count(*)::BIGINT AS n_rows FROM ({_HOUR_LONG}) GROUP BY 1, 2
"""

STREAM_FOCUS_ALERTS = f"""
SELECT doc_id, source, ingested_at AS first_at FROM (
  SELECT doc_id, source, ingested_at,
         row_number() OVER (PARTITION BY doc_id ORDER BY ingested_at, source) AS rn
  FROM doc_snapshots WHERE {_any_contains(SEARCHABLE, presets.FOCUS_KEYWORDS)})
WHERE rn = 1
"""

_MERGE_ORDER = ", ".join(f"{c} DESC NULLS LAST" for c in [
    "ingested_at", "source", "source_id", "title", "body_text", "authors", "tags", "url", "published_at",
    "updated_at", "language", "stars"])
UPSERT_DOCUMENTS = f"""
WITH c AS (SELECT {DOC_COLS} FROM doc_snapshots UNION ALL SELECT {DOC_COLS} FROM ({BUILD_DOCUMENTS}))
SELECT doc_id, source, source_id, title, body_text, authors, tags, url, published_at, updated_at, language,
       stars, ingested_at
FROM (SELECT *, row_number() OVER (PARTITION BY doc_id ORDER BY {_MERGE_ORDER}) AS rn
      FROM c WHERE doc_id <> 'arxiv:')
WHERE rn = 1
"""

# Query name -> SQL, for every job whose result the SQL above states exactly.
BY_JOB = {
    "topic_share_monthly": TOPIC_SHARE_MONTHLY,
    "author_topic_profile": AUTHOR_TOPIC_PROFILE,
    "repo_language_momentum": REPO_LANGUAGE_MOMENTUM,
    "trending_repos": TRENDING_REPOS,
    "upsert_documents": UPSERT_DOCUMENTS,
    "archive_payloads": ARCHIVE_PAYLOADS,
    "stream_dedupe_payloads": STREAM_DEDUPE_PAYLOADS,
    "stream_daily_repo_stars": STREAM_DAILY_REPO_STARS,
    "stream_repo_latest": STREAM_REPO_LATEST,
    "stream_topic_counts_hourly": STREAM_TOPIC_COUNTS_HOURLY,
    "stream_focus_alerts": STREAM_FOCUS_ALERTS,
    "newest_papers": NEWEST_PAPERS,
    "recently_updated_repos": RECENTLY_UPDATED_REPOS,
    "repo_latest_snapshot": REPO_LATEST_SNAPSHOT,
    "paper_latest_version": PAPER_LATEST_VERSION,
    "scan_parquet": SCAN_PARQUET,
    "sink_parquet": SINK_PARQUET,
    "sink_raw_snapshot": SINK_RAW_SNAPSHOT,
    "union_sources": UNION_SOURCES,
    "normalize_text": NORMALIZE_TEXT,
    "drop_empty_documents": DROP_EMPTY_DOCUMENTS,
    "papers_to_documents": PAPERS_TO_DOCUMENTS,
    "repos_to_documents": REPOS_TO_DOCUMENTS,
    "build_documents": BUILD_DOCUMENTS,
    "clean_documents": CLEAN_DOCUMENTS,
    "extract_paper_id": EXTRACT_PAPER_ID,
    "cleaning_report": CLEANING_REPORT,
    "count_total": COUNT_TOTAL,
    "count_by_source": COUNT_BY_SOURCE,
    "validate_written": VALIDATE_WRITTEN,
    "preview": PREVIEW,
    "searchable_text": SEARCHABLE_TEXT,
    "analysis_text": ANALYSIS_TEXT,
    "keyword_filter": KEYWORD_FILTER,
    "ai_filter": AI_FILTER,
    "focus_filter": FOCUS_FILTER,
    "publish_ai_subset": PUBLISH_AI_SUBSET,
    "publish_focus_subset": PUBLISH_FOCUS_SUBSET,
    "keyword_hit_counts": KEYWORD_HIT_COUNTS,
    "focus_counts_by_source": FOCUS_COUNTS_BY_SOURCE,
    "search_papers": SEARCH_PAPERS,
    "search_repos": SEARCH_REPOS,
    "topic_flags": TOPIC_FLAGS,
    "topic_tags": TOPIC_TAGS,
    "tag_documents": TAG_DOCUMENTS,
    "topic_counts_by_source": TOPIC_COUNTS_BY_SOURCE,
    "topic_cooccurrence": TOPIC_COOCCURRENCE,
    "matcher_disagreement": MATCHER_DISAGREEMENT,
    "weekly_topic_trend": WEEKLY_TOPIC_TREND,
    "topic_momentum": TOPIC_MOMENTUM,
    "doc_id_collisions": DOC_ID_COLLISIONS,
    "paper_version_history": PAPER_VERSION_HISTORY,
    "papers_per_month": PAPERS_PER_MONTH,
    "category_counts": CATEGORY_COUNTS,
    "category_trend_monthly": CATEGORY_TREND_MONTHLY,
    "ingest_latency": INGEST_LATENCY,
    "author_paper_counts": AUTHOR_PAPER_COUNTS,
    "top_authors": TOP_AUTHORS,
    "coauthor_pairs": COAUTHOR_PAIRS,
    "new_authors_by_month": NEW_AUTHORS_BY_MONTH,
    "repo_renames": REPO_RENAMES,
    "repo_star_momentum": REPO_STAR_MOMENTUM,
    "daily_repo_stars": DAILY_REPO_STARS,
    "language_counts": LANGUAGE_COUNTS,
    "repo_topic_counts": REPO_TOPIC_COUNTS,
    "duplicate_row_report": DUPLICATE_ROW_REPORT,
    "timestamp_parse_failures": TIMESTAMP_PARSE_FAILURES,
    "validate_raw_records": VALIDATE_RAW_RECORDS,
    "source_freshness": SOURCE_FRESHNESS,
}
