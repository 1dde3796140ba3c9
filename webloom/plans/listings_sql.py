"""Expected-result SQL (DuckDB dialect) for the shop-listing tables over the raw category and page tables."""

CATEGORY_LEVELS = """
SELECT category_id, any_value(class_one) AS class_one, any_value(class_two) AS class_two,
       any_value(class_three) AS class_three,
       regexp_replace(any_value(class_four), '[\\s\\x{85}\\x{a0}\\x{1680}\\x{2000}-\\x{200a}\\x{2028}\\x{2029}\\x{202f}\\x{205f}\\x{3000}\\x1c-\\x1f]+$', '') AS class_four
FROM category_tree GROUP BY category_id"""

SEARCH_REQUESTS = "WITH c AS (" + CATEGORY_LEVELS + """),
p AS (SELECT category_id, class_three || ' ' || class_four AS query, CAST(unnest(range(5)) AS INTEGER) AS page_no FROM c)
SELECT category_id, page_no, query,
       'http://s.shopfront.example/search?q=' || replace(replace(url_encode(query), '%2F', '/'), '~', '%7E')
       || CASE WHEN page_no > 0 THEN '&bcoffset=1&s=' || (44 * page_no) ELSE '' END AS url
FROM p"""

_PAGES = """
pages AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY page_id) AS rn FROM search_pages) WHERE rn = 1),
cfg AS (
  SELECT page_id, crawl_date, fetched_at, class_one, class_two, class_three,
         left(regexp_extract(html, '(?m)^    g_page_config = (.*)$', 1),
              length(regexp_extract(html, '(?m)^    g_page_config = (.*)$', 1)) - 1) AS config
  FROM pages WHERE regexp_matches(html, '(?m)^    g_page_config = (.*)$')
)"""

PAGE_CONFIGS = "WITH " + _PAGES + "\nSELECT page_id, config FROM cfg"

_ITEMS = "WITH " + _PAGES + """,
arr AS (SELECT *, json_extract(config, '$.mods.itemlist.data.auctions') AS auctions FROM cfg WHERE json_valid(config)),
idx AS (SELECT *, unnest(range(CAST(coalesce(json_array_length(auctions), 0) AS BIGINT))) AS pos FROM arr),
it AS (SELECT *, json_extract(auctions, '$[' || pos || ']') AS item FROM idx),
items AS (
  SELECT page_id, CAST(pos AS INTEGER) AS pos, crawl_date, fetched_at, class_one, class_two, class_three,
         item->>'nid' AS nid, item->>'raw_title' AS raw_title, item->>'user_id' AS user_id, item->>'nick' AS nick,
         item->>'item_loc' AS item_loc, 'http:' || (item->>'detail_url') AS detail_url, item->>'shopLink' AS shop_link,
         item->>'view_price' AS view_price, item->>'view_fee' AS view_fee,
         TRY_CAST(item->'shopcard'->>'isTmall' AS BOOLEAN) AS is_tmall,
         TRY_CAST(item->'shopcard'->>'sellerCredit' AS INTEGER) AS seller_credit,
         TRY_CAST(item->'shopcard'->'description'->>0 AS INTEGER) AS score_desc,
         TRY_CAST(item->'shopcard'->'service'->>0 AS INTEGER) AS score_service,
         TRY_CAST(item->'shopcard'->'delivery'->>0 AS INTEGER) AS score_delivery
  FROM it
),
valid AS (
  SELECT * FROM items WHERE nid IS NOT NULL AND raw_title IS NOT NULL AND user_id IS NOT NULL AND nick IS NOT NULL
    AND item_loc IS NOT NULL AND detail_url IS NOT NULL AND shop_link IS NOT NULL AND view_price IS NOT NULL
    AND view_fee IS NOT NULL AND is_tmall IS NOT NULL AND seller_credit IS NOT NULL AND score_desc IS NOT NULL
    AND score_service IS NOT NULL AND score_delivery IS NOT NULL
)"""

_ITEM_COLS = """page_id, pos, crawl_date, class_one, class_two, class_three, nid, raw_title, user_id, nick, item_loc,
       detail_url, shop_link, view_price, view_fee, is_tmall, seller_credit, score_desc, score_service, score_delivery"""

LISTING_ITEMS = _ITEMS + f"\nSELECT {_ITEM_COLS} FROM items"

VALID_ITEMS = _ITEMS + f"\nSELECT {_ITEM_COLS} FROM valid"

GOODS_BASE_INFO = _ITEMS + """
SELECT page_id, pos, nid AS goods_id, raw_title AS goods_name, user_id AS store_id, class_one, class_two, class_three,
       crawl_date FROM valid"""

STORE_BASE_INFO = _ITEMS + """
SELECT page_id, pos, user_id AS store_id, nick AS store_name, CASE WHEN is_tmall THEN 1 ELSE 0 END AS is_tmall,
       item_loc AS location_city, crawl_date FROM valid"""

STORE_CREDIT_INFO = _ITEMS + """
SELECT page_id, pos, user_id AS store_id, seller_credit AS credit_as_seller, score_desc AS score_goods_desc,
       score_service AS score_service_manner, score_delivery AS score_express_speed, crawl_date FROM valid"""

GOODS_SALE_INFO = _ITEMS + """
SELECT page_id, pos, nid AS goods_id,
       CASE WHEN regexp_full_match(view_price, '-?[0-9]+(\\.[0-9]+)?') THEN TRY_CAST(view_price AS DECIMAL(12,2)) END AS view_price,
       CASE WHEN regexp_full_match(view_fee, '-?[0-9]+(\\.[0-9]+)?') THEN TRY_CAST(view_fee AS DECIMAL(12,2)) END AS view_fee,
       crawl_date FROM valid"""

LISTINGS_EXTRACTION = _ITEMS + """,
per AS (SELECT crawl_date, count(*) AS rows FROM valid GROUP BY crawl_date)
SELECT t.table_name, per.crawl_date, per.rows FROM per CROSS JOIN
  (VALUES ('goods_base_info'), ('store_base_info'), ('store_credit_info'), ('goods_sale_info')) AS t(table_name)"""

STORE_SNAPSHOT_UPSERT = _ITEMS + """
SELECT user_id AS store_id,
       arg_max(nick, (crawl_date, fetched_at, page_id, pos)) AS store_name,
       arg_max(CASE WHEN is_tmall THEN 1 ELSE 0 END, (crawl_date, fetched_at, page_id, pos)) AS is_tmall,
       arg_max(item_loc, (crawl_date, fetched_at, page_id, pos)) AS location_city,
       arg_max(seller_credit, (crawl_date, fetched_at, page_id, pos)) AS credit_as_seller,
       arg_max(score_desc, (crawl_date, fetched_at, page_id, pos)) AS score_goods_desc,
       arg_max(score_service, (crawl_date, fetched_at, page_id, pos)) AS score_service_manner,
       arg_max(score_delivery, (crawl_date, fetched_at, page_id, pos)) AS score_express_speed,
       min(crawl_date) AS first_seen, max(crawl_date) AS last_seen, count(*) AS items
FROM valid GROUP BY user_id"""

STORE_SNAPSHOT_HISTORY = _ITEMS + """
SELECT user_id AS store_id, crawl_date,
       arg_max(nick, (fetched_at, page_id, pos)) AS store_name,
       arg_max(CASE WHEN is_tmall THEN 1 ELSE 0 END, (fetched_at, page_id, pos)) AS is_tmall,
       arg_max(item_loc, (fetched_at, page_id, pos)) AS location_city,
       arg_max(seller_credit, (fetched_at, page_id, pos)) AS credit_as_seller,
       arg_max(score_desc, (fetched_at, page_id, pos)) AS score_goods_desc,
       arg_max(score_service, (fetched_at, page_id, pos)) AS score_service_manner,
       arg_max(score_delivery, (fetched_at, page_id, pos)) AS score_express_speed,
       count(*) AS items
FROM valid GROUP BY user_id, crawl_date"""

CATEGORY_PRICE_REPORT = _ITEMS + """,
p AS (SELECT *, CASE WHEN regexp_full_match(view_price, '-?[0-9]+(\\.[0-9]+)?') THEN TRY_CAST(view_price AS DECIMAL(12,2)) END AS price FROM valid)
SELECT crawl_date, class_one, class_two, class_three, count(*) AS items, count(DISTINCT user_id) AS stores, count(price) AS priced,
       min(price) AS min_price, quantile_disc(price, 0.5) AS median_price, max(price) AS max_price
FROM p GROUP BY ALL"""
