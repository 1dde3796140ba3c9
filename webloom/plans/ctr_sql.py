"""Expected-result SQL (DuckDB dialect) for the click-through feature pipeline over the raw tables."""

_SIDES = """
qt AS (SELECT query_id AS id, list_filter(string_split(min(tokens), '|'), lambda x: x <> '') AS tokens FROM query_tokens GROUP BY 1),
kt AS (SELECT keyword_id AS id, list_filter(string_split(min(tokens), '|'), lambda x: x <> '') AS tokens FROM keyword_tokens GROUP BY 1),
tt AS (SELECT title_id AS id, list_filter(string_split(min(tokens), '|'), lambda x: x <> '') AS tokens FROM title_tokens GROUP BY 1),
dt AS (SELECT description_id AS id, list_filter(string_split(min(tokens), '|'), lambda x: x <> '') AS tokens FROM description_tokens GROUP BY 1),
up AS (SELECT user_id, min(attrs) AS attrs FROM (
         SELECT user_id, list_filter([CAST(gender AS VARCHAR), CAST(age AS VARCHAR)], lambda x: x IS NOT NULL) AS attrs
         FROM user_profiles) GROUP BY user_id)"""

_ENRICHED = """,
e AS (
  SELECT row_number() OVER () AS rid, l.clicks, l.impressions, l.ad_id, l.advertiser_id, l.position, l.query_id,
         l.keyword_id, l.title_id, l.description_id, l.user_id,
         qt.tokens AS query_tokens, kt.tokens AS keyword_tokens, tt.tokens AS title_tokens,
         dt.tokens AS description_tokens, up.attrs AS profile
  FROM ad_log l JOIN qt ON l.query_id = qt.id JOIN kt ON l.keyword_id = kt.id JOIN tt ON l.title_id = tt.id
       JOIN dt ON l.description_id = dt.id JOIN up ON l.user_id = up.user_id
),
h AS (
  SELECT *,
    coalesce(list_sum(list_transform(keyword_tokens, lambda a: len(list_filter(query_tokens, lambda q: q = a)))), 0) AS hk,
    coalesce(list_sum(list_transform(title_tokens, lambda a: len(list_filter(query_tokens, lambda q: q = a)))), 0) AS ht,
    coalesce(list_sum(list_transform(description_tokens, lambda a: len(list_filter(query_tokens, lambda q: q = a)))), 0) AS hd
  FROM e
)"""

_OCC = """,
occ AS (
  SELECT rid, '1' AS family, '1' AS a, CAST(hk AS VARCHAR) AS b FROM h
  UNION ALL SELECT rid, '1', '2', CAST(ht AS VARCHAR) FROM h
  UNION ALL SELECT rid, '1', '3', CAST(hd AS VARCHAR) FROM h
  UNION ALL SELECT rid, '2', unnest(query_tokens), CAST(ad_id AS VARCHAR) FROM h
  UNION ALL SELECT rid, '3', unnest(profile), CAST(advertiser_id AS VARCHAR) FROM h
  UNION ALL SELECT rid, '4', unnest(query_tokens), CAST(advertiser_id AS VARCHAR) FROM h
),
dict AS (SELECT family, a, b, CAST(row_number() OVER (ORDER BY family, a, b) AS INTEGER) AS feature_id
         FROM (SELECT DISTINCT family, a, b FROM occ)),
enc AS (
  SELECT rid, ad_id, query_id, user_id, clicks, impressions,
         list(feature_id ORDER BY feature_id) AS indices, list(n ORDER BY feature_id) AS counts
  FROM (SELECT o.rid, d.feature_id, CAST(count(*) AS INTEGER) AS n FROM occ o JOIN dict d USING (family, a, b) GROUP BY ALL) x
  JOIN h USING (rid) GROUP BY ALL
),
valid AS (SELECT * FROM enc WHERE impressions > 0 AND clicks >= 0 AND clicks <= impressions),
ex AS (
  SELECT rid, ad_id, query_id, user_id, 1.0 AS label, CAST(clicks AS DOUBLE) AS weight FROM valid WHERE clicks > 0
  UNION ALL SELECT rid, ad_id, query_id, user_id, 0.0, CAST(impressions - clicks AS DOUBLE) FROM valid WHERE impressions - clicks > 0
)"""

BASE = "WITH " + _SIDES + _ENRICHED
FULL = BASE + _OCC

TOKEN_TABLE_DEDUPE = "WITH " + _SIDES + """
SELECT 'query' AS kind, id, tokens FROM qt UNION ALL SELECT 'keyword', id, tokens FROM kt
UNION ALL SELECT 'title', id, tokens FROM tt UNION ALL SELECT 'description', id, tokens FROM dt"""

USER_PROFILE_DEDUPE = "WITH " + _SIDES + "\nSELECT user_id, attrs FROM up"

ENRICH_IMPRESSIONS = BASE + """
SELECT clicks, impressions, ad_id, advertiser_id, position, query_id, keyword_id, title_id, description_id, user_id,
       query_tokens, keyword_tokens, title_tokens, description_tokens, profile FROM e"""

TOKEN_MATCH_FEATURES = BASE + """
SELECT DISTINCT query_id, keyword_id, title_id, description_id, CAST(hk AS INTEGER) AS hits_keyword,
       CAST(ht AS INTEGER) AS hits_title, CAST(hd AS INTEGER) AS hits_description FROM h"""

QUERY_AD_FEATURES = BASE + """
SELECT token, ad_id, count(*) AS occurrences FROM (SELECT unnest(query_tokens) AS token, ad_id FROM e) GROUP BY ALL"""

USER_ADVERTISER_FEATURES = BASE + """
SELECT value, advertiser_id, count(*) AS occurrences FROM (SELECT unnest(profile) AS value, advertiser_id FROM e) GROUP BY ALL"""

QUERY_ADVERTISER_FEATURES = BASE + """
SELECT token, advertiser_id, count(*) AS occurrences FROM (SELECT unnest(query_tokens) AS token, advertiser_id FROM e) GROUP BY ALL"""

EXPAND_FEATURES = BASE + _OCC + """
SELECT family, a, b, count(*) AS occurrences, count(DISTINCT rid) AS instances FROM occ GROUP BY ALL"""

FEATURE_DICTIONARY = FULL + "\nSELECT family, a, b, feature_id FROM dict"

ENCODED_WITHOUT_IDS = FULL + "\nSELECT ad_id, query_id, user_id, clicks, impressions, indices, counts FROM enc"

VALID_WITHOUT_IDS = FULL + "\nSELECT ad_id, query_id, user_id, clicks, impressions, indices, counts FROM valid"

LABELLED_WITHOUT_IDS = FULL + "\nSELECT ad_id, query_id, user_id, label, weight FROM ex"

TRAINING_SIZE = FULL + """
SELECT count(*) AS instances, CAST(coalesce(sum(impressions), 0) AS BIGINT) AS examples,
       CAST(coalesce(sum(clicks), 0) AS BIGINT) AS positives FROM valid"""

_POSITION_EX = FULL + """,
pex AS (SELECT ex.label, ex.weight, e.position FROM ex JOIN e USING (rid) WHERE e.position IS NOT NULL AND e.position <> 0)"""

AREA_UNDER_ROC = _POSITION_EX + """,
per AS (SELECT 1.0 / position AS s, sum(CASE WHEN label > 0.5 THEN weight ELSE 0 END) AS pos,
               sum(CASE WHEN label <= 0.5 THEN weight ELSE 0 END) AS neg FROM pex GROUP BY 1),
acc AS (SELECT pos, neg, coalesce(sum(neg) OVER (ORDER BY s ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below FROM per)
SELECT sum(pos * (below + 0.5 * neg)) / (sum(pos) * sum(neg)) AS auc FROM acc"""

MEAN_ABSOLUTE_ERROR = _POSITION_EX + """
SELECT sum(weight * abs(0.1 / position - label)) / sum(weight) AS mae FROM pex"""

ADVERTISER_CTR_REPORT = """
SELECT advertiser_id, CAST(sum(impressions) AS BIGINT) AS impressions, CAST(sum(clicks) AS BIGINT) AS clicks,
       CAST(sum(clicks) AS DOUBLE) / sum(impressions) AS ctr
FROM ad_log WHERE impressions > 0 AND clicks >= 0 AND clicks <= impressions GROUP BY advertiser_id"""
