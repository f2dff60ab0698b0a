"""DuckDB expressions used by the reference SQL that states what several jobs return.

The reference SQL is an independent statement of each job's result, run by the tests in
DuckDB over the same Parquet tables registered as views under their table names.
"""

# Python str.strip over a column: the same whitespace set as functions.text.PY_WHITESPACE.
_WS = r"[\t-\r\x1c-\x1f\x85\p{Z}]"


def strip(col: str) -> str:
    return f"regexp_replace({col}, '^{_WS}+|{_WS}+$', '', 'g')"


def parse_utc(col: str) -> str:
    """Accepted time forms to a naive UTC timestamp, anything else NULL."""
    form = r"\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?"
    zoned = f"CASE WHEN regexp_matches({col}, '(Z|[+-]\\d{{2}}:\\d{{2}})$') THEN {col} ELSE {col} || 'Z' END"
    return (f"(CASE WHEN regexp_full_match({col}, '{form}') "
            f"THEN try_cast({zoned} AS TIMESTAMPTZ) AT TIME ZONE 'UTC' END)")


def sentiment(col: str = "prediction") -> str:
    return f"(CASE WHEN {col} = 1 THEN 'Positive' ELSE 'Negative' END)"


DISTINCT_LOG = ("(SELECT DISTINCT title, source, url, prob, prediction, published_at, ingested_at "
                "FROM prediction_log)")


def articles_cte(mapping: str = "provider", size: int = 50, extra: str = "") -> str:
    """SQL producing one normalised article per item of each landed response.

    `mapping` is 'provider' (exactly 'newsdata' means NewsData, else NewsAPI), 'newsapi' or
    'newsdata'. Columns: response_id, pos, provider, title, description, source, url,
    published_at, fetched_at and the `extra` response columns (comma-led list).
    """
    nd = {"provider": "coalesce(provider = 'newsdata', false)", "newsapi": "false", "newsdata": "true"}[mapping]
    cut = f"least(json_array_length(arr)::BIGINT, {size})"
    return f"""
(WITH r AS (
   SELECT response_id, provider, fetched_at{extra}, {nd} AS nd,
          CASE WHEN {nd} THEN json_extract(body, '$.results') ELSE json_extract(body, '$.articles') END AS arr
   FROM provider_responses WHERE json_valid(body) AND json_type(body) = 'OBJECT'),
 e AS (
   SELECT *, unnest(range(CASE WHEN json_type(arr) <> 'ARRAY' OR arr IS NULL THEN 0
                               WHEN nd THEN {cut} ELSE json_array_length(arr)::BIGINT END)) AS i
   FROM r),
 f AS (
   SELECT *, json_extract(arr, '$[' || i || ']') AS item FROM e),
 g AS (
   SELECT *, CASE WHEN nd THEN item->>'$.pubDate' ELSE item->>'$.publishedAt' END AS d FROM f)
 SELECT response_id, i::INT AS pos, provider,
        coalesce(item->>'$.title', '') AS title,
        coalesce(item->>'$.description', '') AS description,
        coalesce(CASE WHEN nd THEN item->>'$.source_id' ELSE item->>'$.source.name' END, '') AS source,
        coalesce(CASE WHEN nd THEN item->>'$.link' ELSE item->>'$.url' END, '') AS url,
        CASE WHEN coalesce(d, '') = '' THEN fetched_at AT TIME ZONE 'UTC' ELSE {parse_utc('d')} END AS published_at,
        fetched_at AT TIME ZONE 'UTC' AS fetched_at{extra}
 FROM g)"""


def first_per_title(articles: str) -> str:
    """The first article (fetched_at, response_id, pos) of each non-empty stripped title."""
    return f"""
(SELECT * EXCLUDE (rn) FROM (
   SELECT *, row_number() OVER (PARTITION BY title_key ORDER BY fetched_at, response_id, pos) AS rn
   FROM (SELECT *, {strip('title')} AS title_key FROM {articles}) WHERE title_key <> '')
 WHERE rn = 1)"""


# Spark's default English stop words (StopWordsRemover.loadDefaultStopWords("english")), in
# the order Spark lists them; the reference SQL removes them from tokens. The words with an
# apostrophe can never equal a token, since tokens are runs of ASCII letters, digits and '_'.
ENGLISH_STOP_WORDS = """
i me my myself we our ours ourselves you your yours yourself yourselves he him his himself she her
hers herself it its itself they them their theirs themselves what which who whom this that these
those am is are was were be been being have has had having do does did doing a an the and but if
or because as until while of at by for with about against between into through during before
after above below to from up down in out on off over under again further then once here there
when where why how all any both each few more most other some such no nor not only own same so
than too very s t can will just don should now i'll you'll he'll she'll we'll they'll i'd you'd
he'd she'd we'd they'd i'm you're he's she's it's we're they're i've we've you've they've isn't
aren't wasn't weren't haven't hasn't hadn't don't doesn't didn't won't wouldn't shan't shouldn't
mustn't can't couldn't cannot could here's how's let's ought that's there's what's when's where's
who's why's would
""".split()

_STOP_LIST = "[" + ", ".join("'" + w.replace("'", "''") + "'" for w in ENGLISH_STOP_WORDS) + "]"


def tokens(col: str) -> str:
    """Lower-case runs of ASCII letters, digits and '_' (NULL text gives an empty list)."""
    return f"regexp_extract_all(lower(coalesce({col}, '')), '[a-z0-9_]+')"


def terms(col: str) -> str:
    """Tokens without the English stop words, order and repeats kept."""
    return f"list_filter({tokens(col)}, lambda w: NOT list_contains({_STOP_LIST}, w))"


def bucket_ctes(terms_table: str = "terms") -> str:
    """CTEs ending in `buckets(w, bucket)`: MurmurHash3 x86-32, seed 42, of each ASCII term
    of `terms_table(w)`, modulo 2^18, in 64-bit unsigned arithmetic reduced modulo 2^32."""
    return f"""
blocks AS (
  SELECT w, length(w) AS n,
         [list_sum([ascii(substr(w, 4 * i + j + 1, 1))::UBIGINT << (8 * j) FOR j IN range(4)])::UBIGINT
            * 3432918353 % 4294967296 FOR i IN range(length(w) // 4 + 1)] AS raw
  FROM {terms_table}),
keyed AS (
  SELECT w, n, [(((k << 15) | (k >> 17)) % 4294967296) * 461845907 % 4294967296 FOR k IN raw] AS ks
  FROM blocks),
folded AS (
  SELECT w, xor(xor(list_reduce(list_prepend(42::UBIGINT, ks[1:n // 4]),
           lambda h, k: ((((xor(h, k) << 13) | (xor(h, k) >> 19)) % 4294967296) * 5 + 3864292196) % 4294967296),
         ks[-1]), n::UBIGINT) AS h
  FROM keyed),
mix1 AS (SELECT w, xor(h, h >> 16) * 2246822507 % 4294967296 AS h FROM folded),
mix2 AS (SELECT w, xor(h, h >> 13) * 3266489909 % 4294967296 AS h FROM mix1),
buckets AS (SELECT w, (xor(h, h >> 16) % 262144)::INT AS bucket FROM mix2)"""
