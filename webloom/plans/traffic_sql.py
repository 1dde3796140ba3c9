"""Expected-result SQL (DuckDB dialect) stating what each traffic report returns.

Written independently of the Spark code, over the raw ``weblog_lines`` table; the tests run both
and compare.  ``COUNTED_PARSED`` is the shared prefix: first deliveries, fields and referrals.
"""

_PARSE = """
fields AS (
  SELECT file_name, arrived_at, line,
         split_part(line, ' ', 1) AS ip,
         CASE WHEN regexp_matches(regexp_extract(line, '\\[([^\\]]*)\\]', 1), '^\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}$')
              THEN try_strptime(regexp_extract(line, '\\[([^\\]]*)\\]', 1), '%Y-%m-%d %H:%M:%S') END AS logged_at,
         string_split(rtrim(string_split(rtrim(line, '"'), '"')[2], ' '), ' ')[2] AS page,
         string_split(rtrim(line, '"'), '"')[4] AS referrer,
         string_split(rtrim(line, '"'), '"')[6] AS agent
  FROM {source}
),
hosted AS (
  SELECT *, string_split(rtrim(referrer, '/'), '/')[3] AS host FROM fields
),
engined AS (
  SELECT *, CASE host WHEN 'www.findit.example' THEN 'q' WHEN 'search.yoyo.example' THEN 'p'
                      WHEN 'cn.seek.example' THEN 'q' WHEN 'www.lookup.example' THEN 'wd'
                      WHEN 'www.sousuo.example' THEN 'query' END AS param
  FROM hosted
),
parsed AS (
  SELECT file_name, arrived_at, line, ip, logged_at, page, referrer, agent,
         CASE WHEN param IS NOT NULL THEN host END AS engine,
         CASE WHEN param IS NOT NULL THEN coalesce(
           CASE WHEN instr(referrer, '?') > 0 THEN split_part(substr(
             list_filter(string_split(substr(referrer, instr(referrer, '?') + 1), '&'),
                         lambda x: starts_with(x, param || '='))[1], length(param) + 2), '=', 1) END, '') END AS keyword,
         CASE WHEN agent IS NULL THEN NULL WHEN contains(agent, 'Android') THEN 'Android'
              WHEN contains(agent, 'iPhone') THEN 'iPhone' ELSE 'Default' END AS device
  FROM engined
)"""

_COUNTED = """
firsts AS (SELECT file_name, min(arrived_at) AS arrived_at FROM weblog_lines GROUP BY file_name),
counted AS (SELECT w.* FROM weblog_lines w JOIN firsts f ON w.file_name = f.file_name AND w.arrived_at = f.arrived_at),"""

COUNTED_PARSED = "WITH " + _COUNTED + _PARSE.format(source="counted")
ALL_PARSED = "WITH " + _PARSE.format(source="weblog_lines")

LOG_FIELDS = ALL_PARSED + """
SELECT file_name, arrived_at, line, ip, logged_at, page, referrer, agent FROM parsed"""

PV_TOTAL = "WITH " + _COUNTED.rstrip(",") + "\nSELECT count(*) AS pv FROM counted"

PV_BY_IP = COUNTED_PARSED + "\nSELECT ip, count(*) AS pv FROM parsed GROUP BY ip"

TOP_IPS = COUNTED_PARSED + """,
c AS (SELECT ip, count(*) AS pv FROM parsed GROUP BY ip)
SELECT CAST(row_number() OVER (ORDER BY pv DESC, ip ASC) AS INTEGER) AS rank, ip, pv
FROM c ORDER BY pv DESC, ip ASC LIMIT 10"""

SEARCH_REFERRALS = ALL_PARSED + """
SELECT file_name, line, referrer, engine, keyword FROM parsed WHERE referrer IS NOT NULL"""

PV_BY_ENGINE = COUNTED_PARSED + "\nSELECT engine, count(*) AS pv FROM parsed WHERE engine IS NOT NULL GROUP BY engine"

PV_BY_KEYWORD = COUNTED_PARSED + "\nSELECT keyword, count(*) AS pv FROM parsed WHERE keyword <> '' GROUP BY keyword"

ENGINE_KEYWORD_PV = COUNTED_PARSED + """
SELECT engine, keyword, count(*) AS pv FROM parsed WHERE engine IS NOT NULL GROUP BY engine, keyword"""

PV_BY_DEVICE = COUNTED_PARSED + "\nSELECT device, count(*) AS pv FROM parsed WHERE device IS NOT NULL GROUP BY device"

PV_BY_PAGE = COUNTED_PARSED + "\nSELECT page, count(*) AS pv FROM parsed WHERE page IS NOT NULL GROUP BY page"

_SIX = """
SELECT {by}'total' AS report, CAST(NULL AS VARCHAR) AS key, count(*) AS pv FROM {src} GROUP BY {grp}ALL
UNION ALL SELECT {by}'ip', ip, count(*) FROM {src} GROUP BY ALL
UNION ALL SELECT {by}'engine', engine, count(*) FROM {src} WHERE engine IS NOT NULL GROUP BY ALL
UNION ALL SELECT {by}'keyword', keyword, count(*) FROM {src} WHERE keyword <> '' GROUP BY ALL
UNION ALL SELECT {by}'device', device, count(*) FROM {src} WHERE device IS NOT NULL GROUP BY ALL
UNION ALL SELECT {by}'page', page, count(*) FROM {src} WHERE page IS NOT NULL GROUP BY ALL"""

TRAFFIC_BATCH_REPORTS = COUNTED_PARSED + _SIX.format(by="", src="parsed", grp="")

TRAFFIC_REPLAY_WINDOWS = COUNTED_PARSED + """,
timed AS (SELECT *, date_trunc('hour', logged_at) AS window_start FROM parsed WHERE logged_at IS NOT NULL)
""" + _SIX.format(by="window_start, ", src="timed", grp="")

TOP_IPS_PER_WINDOW = COUNTED_PARSED + """,
c AS (SELECT date_trunc('hour', logged_at) AS window_start, ip, count(*) AS pv
      FROM parsed WHERE logged_at IS NOT NULL GROUP BY ALL),
r AS (SELECT window_start, CAST(row_number() OVER (PARTITION BY window_start ORDER BY pv DESC, ip ASC) AS INTEGER) AS rank, ip, pv FROM c)
SELECT * FROM r WHERE rank <= 10"""

MALFORMED_LOG_LINES = ALL_PARSED + """,
r AS (SELECT file_name, arrived_at, line,
        CASE WHEN line = '' THEN 'empty' WHEN agent IS NULL THEN 'too_few_fields'
             WHEN page IS NULL THEN 'no_page' WHEN logged_at IS NULL THEN 'no_time' END AS reason FROM parsed)
SELECT * FROM r WHERE reason IS NOT NULL"""

UNIQUE_VISITORS_HOURLY_EXACT = COUNTED_PARSED + """
SELECT date_trunc('hour', logged_at) AS hour_start, count(DISTINCT ip) AS uv
FROM parsed WHERE logged_at IS NOT NULL GROUP BY ALL"""

KEYWORD_PV_HOURLY = COUNTED_PARSED + """
SELECT date_trunc('hour', logged_at) AS window_start, keyword, count(*) AS pv
FROM parsed WHERE logged_at IS NOT NULL AND keyword <> '' GROUP BY ALL"""
