"""DuckDB SQL stating what each exact query returns, used to check the Spark jobs.

The SQL runs over the same Parquet tables registered as views under their
names (``till_lines``, ``reviews``, ``products``, ``watch_sets``).  It is an
independent statement of each result: till lines are split with a regular
expression instead of a CSV parser, and itemsets are enumerated with a
recursive CTE over basket occurrences.  Defaults match the jobs: size
threshold 4, support 1% of daily baskets (5 chunks), 2% of user baskets and
15% of business baskets (2 chunks), 20% of customer baskets, never below 20
baskets; relative support uses exactly 5% of the daily baskets.
"""

from __future__ import annotations

# Till lines split into CSV fields: fields are quoted ("" inside stands for ")
# or bare; a trailing carriage return is not data.
PARSED_TILL_LINES = r"""
raw_lines AS (
  SELECT line_id, src_file, line_no, loaded_ts, line, regexp_replace(line, '\r$', '') AS text
  FROM till_lines
),
parsed AS (
  SELECT *,
    list_transform(regexp_extract_all(text || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
      lambda f: CASE WHEN len(f) >= 2 AND starts_with(f, '"') AND ends_with(f, '"')
                THEN replace(f[2:len(f) - 1], '""', '"') ELSE f END) AS fields
  FROM raw_lines
),
classified AS (
  SELECT *,
    CASE WHEN text = '' THEN 'blank'
         WHEN len(fields) < 6 THEN 'short'
         WHEN fields[1] = 'TRANSACTION_DT' THEN 'header'
         WHEN len(string_split(fields[1], '/')) < 3 THEN 'bad_date' END AS reason
  FROM parsed
),
kept AS (
  SELECT line_id, src_file, loaded_ts, fields[1] AS txn_date, fields[2] AS customer_id, fields[6] AS product_id
  FROM classified WHERE reason IS NULL
),
pairs AS (
  SELECT line_id,
    string_split(txn_date, '/')[1] || '/' || string_split(txn_date, '/')[2] || '/' ||
      string_split(txn_date, '/')[3][3:] || '-' || ltrim(customer_id, '0') AS basket_id,
    ltrim(product_id, '0') AS item,
    ltrim(customer_id, '0') AS customer,
    txn_date
  FROM kept
),
row_counts AS (SELECT basket_id, count(*) AS n_rows FROM pairs GROUP BY basket_id),
daily AS (
  SELECT basket_id, list_sort(list_distinct(list(item))) AS items
  FROM pairs WHERE basket_id IN (SELECT basket_id FROM row_counts WHERE n_rows > 4)
  GROUP BY basket_id
)
"""

VALID_REVIEWS = """
valid AS (
  SELECT user_id, business_id, review_ts, ingested_ts FROM reviews
  WHERE user_id IS NOT NULL AND business_id IS NOT NULL
    AND NOT (user_id = 'user_id' AND business_id = 'business_id')
),
user_b AS (SELECT user_id AS basket_id, list_sort(list_distinct(list(business_id))) AS items FROM valid GROUP BY user_id),
business_b AS (SELECT business_id AS basket_id, list_sort(list_distinct(list(user_id))) AS items FROM valid GROUP BY business_id)
"""


def _frequent(baskets: str, share: str, floor: int = 20) -> str:
    """CTEs ``n_b``, ``sup``, ``occ`` and ``freq`` for whole-table mining of ``baskets``."""
    return f"""
n_b AS (SELECT count(*) AS n FROM {baskets}),
sup AS (SELECT greatest({floor}, CAST(ceil(n * CAST('{share}' AS DECIMAL(18, 6))) AS BIGINT)) AS s FROM n_b),
occ(basket_id, itemset, rest) AS (
  SELECT basket_id, [items[i]], items[i + 1:] FROM {baskets}, range(1, len(items) + 1) r(i)
  UNION ALL
  SELECT o.basket_id, list_append(o.itemset, o.rest[j]), o.rest[j + 1:]
  FROM occ o, range(1, len(o.rest) + 1) r(j)
  WHERE o.itemset IN (SELECT itemset FROM occ GROUP BY itemset HAVING count(*) >= (SELECT s FROM sup))
),
freq AS (
  SELECT itemset, len(itemset) AS size, count(*) AS support FROM occ
  GROUP BY itemset HAVING count(*) >= (SELECT s FROM sup)
)
"""


def _son(baskets: str, share: str, chunks: int, floor: int = 20) -> str:
    """CTEs for partitioned mining: ``thr`` per chunk, ``cocc`` occurrences, ``cand`` candidates."""
    return f"""
n_b AS (SELECT count(*) AS n FROM {baskets}),
sup AS (SELECT greatest({floor}, CAST(ceil(n * CAST('{share}' AS DECIMAL(18, 6))) AS BIGINT)) AS s FROM n_b),
chunked AS (
  SELECT basket_id, items, CAST(('0x' || substr(md5(basket_id), 1, 8))::UBIGINT % {chunks} AS BIGINT) AS chunk
  FROM {baskets}
),
thr AS (
  SELECT chunk, count(*) AS n_baskets, (SELECT n FROM n_b) AS total_baskets,
    greatest(1, (SELECT s FROM sup) * count(*) // (SELECT n FROM n_b)) AS threshold
  FROM chunked GROUP BY chunk
),
cocc(chunk, itemset, rest) AS (
  SELECT chunk, [items[i]], items[i + 1:] FROM chunked, range(1, len(items) + 1) r(i)
  UNION ALL
  SELECT o.chunk, list_append(o.itemset, o.rest[j]), o.rest[j + 1:]
  FROM cocc o, range(1, len(o.rest) + 1) r(j)
  WHERE o.itemset IN (
    SELECT itemset FROM (SELECT itemset, chunk, count(*) AS n FROM cocc GROUP BY itemset, chunk) c
    JOIN thr USING (chunk) WHERE c.n >= thr.threshold)
),
local_counts AS (
  SELECT chunk, itemset, count(*) AS local_support FROM cocc GROUP BY chunk, itemset
),
local_freq AS (
  SELECT l.chunk, l.itemset, l.local_support FROM local_counts l JOIN thr USING (chunk)
  WHERE l.local_support >= thr.threshold
),
cand AS (
  SELECT itemset, len(itemset) AS size, sum(local_support) AS support
  FROM local_counts WHERE itemset IN (SELECT itemset FROM local_freq) GROUP BY itemset
)
"""


def _with(*parts: str) -> str:
    return "WITH RECURSIVE " + ",\n".join(p.strip() for p in parts)


READ_REVIEW_PAIRS = _with(VALID_REVIEWS) + "\nSELECT user_id, business_id FROM valid"

QUARANTINE_REVIEWS = """
SELECT user_id, business_id, review_ts, ingested_ts,
  CASE WHEN user_id = 'user_id' AND business_id = 'business_id' THEN 'header' ELSE 'missing_field' END AS reason
FROM reviews
WHERE (user_id = 'user_id' AND business_id = 'business_id') OR user_id IS NULL OR business_id IS NULL
"""

USER_BASKETS = _with(VALID_REVIEWS) + "\nSELECT basket_id AS user_id, items, len(items) AS n_items FROM user_b"

BUSINESS_BASKETS = _with(VALID_REVIEWS) + "\nSELECT basket_id AS business_id, items, len(items) AS n_items FROM business_b"

READ_TILL_LINES = _with(PARSED_TILL_LINES) + "\nSELECT line_id, src_file, loaded_ts, txn_date, customer_id, product_id FROM kept"

QUARANTINE_TILL_LINES = _with(PARSED_TILL_LINES) + "\nSELECT line_id, src_file, line_no, reason FROM classified WHERE reason IS NOT NULL"

EXPORT_DAILY_PAIRS = _with(PARSED_TILL_LINES) + "\nSELECT line_id, basket_id, item FROM pairs"

DAILY_BASKET_LINE_COUNTS = _with(PARSED_TILL_LINES) + """
SELECT basket_id, count(*) AS n_rows, count(DISTINCT item) AS n_items FROM pairs GROUP BY basket_id"""

QUALIFY_DAILY_BASKETS = _with(PARSED_TILL_LINES) + """
SELECT line_id, basket_id, item FROM pairs WHERE basket_id IN (SELECT basket_id FROM row_counts WHERE n_rows > 4)"""

DAILY_BASKETS = _with(PARSED_TILL_LINES) + "\nSELECT basket_id, items, len(items) AS n_items FROM daily"

DAILY_BASKET_THRESHOLD_PROFILE = _with(PARSED_TILL_LINES) + """
SELECT t.threshold,
  (SELECT count(*) FROM row_counts WHERE n_rows > t.threshold) AS n_baskets,
  (SELECT coalesce(sum(n_rows), 0) FROM row_counts WHERE n_rows > t.threshold) AS n_pair_rows,
  (SELECT count(DISTINCT item) FROM pairs p JOIN row_counts r USING (basket_id) WHERE r.n_rows > t.threshold) AS n_items
FROM range(0, 21) t(threshold)"""

FREQUENT_DAILY_PRODUCTS = _with(PARSED_TILL_LINES, _frequent("daily", "0.01")) + """
SELECT array_to_string(itemset, ',') AS itemset, size, support FROM freq"""

CHUNK_THRESHOLDS = _with(PARSED_TILL_LINES, _son("daily", "0.01", 5)) + """
SELECT chunk, n_baskets, total_baskets, threshold FROM thr"""

LOCAL_FREQUENT_ITEMSETS = _with(PARSED_TILL_LINES, _son("daily", "0.01", 5)) + """
SELECT chunk, array_to_string(itemset, ',') AS itemset, len(itemset) AS size, local_support FROM local_freq"""

SON_CANDIDATES = _with(PARSED_TILL_LINES, _son("daily", "0.01", 5)) + """
SELECT array_to_string(itemset, ',') AS itemset, size FROM cand"""

CANDIDATE_SUPPORTS = _with(PARSED_TILL_LINES, _son("daily", "0.01", 5)) + """
SELECT array_to_string(itemset, ',') AS itemset, size, support, support >= (SELECT s FROM sup) AS frequent FROM cand"""

WRITE_ITEMSET_REPORT = _with(PARSED_TILL_LINES, _son("daily", "0.01", 5)) + """
SELECT 'candidate' AS section, size, array_to_string(itemset, ',') AS itemset, support FROM cand
UNION ALL
SELECT 'frequent' AS section, size, array_to_string(itemset, ',') AS itemset, support FROM cand
WHERE support >= (SELECT s FROM sup)"""

FREQUENT_BUSINESS_SETS = _with(VALID_REVIEWS, _frequent("user_b", "0.02")) + """
SELECT array_to_string(itemset, ',') AS itemset, size, support FROM freq"""

FREQUENT_USER_SETS = _with(VALID_REVIEWS, _frequent("business_b", "0.15")) + """
SELECT array_to_string(itemset, ',') AS itemset, size, support FROM freq"""

CUSTOMER_BASKETS = """
customer_b AS (SELECT customer AS basket_id, list_sort(list_distinct(list(item))) AS items FROM pairs GROUP BY customer)
"""

FREQUENT_CUSTOMER_PRODUCTS = _with(PARSED_TILL_LINES, CUSTOMER_BASKETS, _frequent("customer_b", "0.2")) + """
SELECT array_to_string(itemset, ',') AS itemset, size, support FROM freq"""

FREQUENT_ITEMSET_LEVELS = _with(PARSED_TILL_LINES, _frequent("daily", "0.01")) + """
SELECT size, count(*) AS n_itemsets, list(array_to_string(itemset, ',') ORDER BY itemset) AS itemsets
FROM freq GROUP BY size"""

RANKED_FREQUENT_ITEMSETS = _with(PARSED_TILL_LINES, _frequent("daily", "0.01")) + """
SELECT row_number() OVER (ORDER BY size, itemset) AS rank, array_to_string(itemset, ',') AS itemset, size, support
FROM freq"""

FREQUENT_PRODUCTS_RELATIVE_SUPPORT = _with(PARSED_TILL_LINES, _frequent("daily", "0.05", floor=1)) + """
SELECT array_to_string(itemset, ',') AS itemset, size, support, support / (SELECT n FROM n_b) AS share FROM freq"""

MAXIMAL_FREQUENT_ITEMSETS = _with(PARSED_TILL_LINES, _frequent("daily", "0.01")) + """
SELECT array_to_string(f.itemset, ',') AS itemset, f.size, f.support FROM freq f
WHERE NOT EXISTS (SELECT 1 FROM freq g WHERE g.size = f.size + 1 AND list_has_all(g.itemset, f.itemset))"""

CLOSED_FREQUENT_ITEMSETS = _with(PARSED_TILL_LINES, _frequent("daily", "0.01")) + """
SELECT array_to_string(f.itemset, ',') AS itemset, f.size, f.support FROM freq f
WHERE NOT EXISTS (SELECT 1 FROM freq g WHERE g.size > f.size AND g.support = f.support
                  AND list_has_all(g.itemset, f.itemset))"""

ASSOCIATION_RULES = _with(PARSED_TILL_LINES, _frequent("daily", "0.01")) + """
SELECT array_to_string(list_filter(z.itemset, lambda v: v <> y.item), ',') AS antecedent, y.item AS consequent,
  z.support, z.support / x.support AS confidence,
  (z.support / x.support) * (SELECT n FROM n_b) / s1.support AS lift
FROM freq z, unnest(z.itemset) AS y(item)
JOIN freq x ON x.itemset = list_filter(z.itemset, lambda v: v <> y.item)
JOIN freq s1 ON s1.itemset = [y.item]
WHERE z.size >= 2 AND z.support / x.support >= 0.5"""

LABELED_FREQUENT_PRODUCTS = _with(PARSED_TILL_LINES, _frequent("daily", "0.01")) + """,
labelled AS (
  SELECT f.itemset, list(p.label ORDER BY u.pos) AS labels
  FROM freq f, unnest(f.itemset) WITH ORDINALITY AS u(item, pos)
  LEFT JOIN products p ON ltrim(p.product_id, '0') = u.item
  GROUP BY f.itemset
)
SELECT array_to_string(f.itemset, ',') AS itemset, f.size, f.support, l.labels
FROM freq f JOIN labelled l USING (itemset)"""

ITEM_PAIRS = """
item_pairs AS (
  SELECT items[i] AS item_a, items[j] AS item_b, count(*) AS n
  FROM daily, range(1, len(items) + 1) r(i), range(1, len(items) + 1) q(j)
  WHERE i < j GROUP BY ALL
)
"""

TOP_FREQUENT_PRODUCT_PAIRS = _with(PARSED_TILL_LINES, ITEM_PAIRS) + """
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY n DESC, item_a, item_b) AS rank, item_a, item_b, n AS support FROM item_pairs
) WHERE rank <= 100"""

PAIR_COOCCURRENCE_COUNTS = _with(PARSED_TILL_LINES, ITEM_PAIRS) + """
SELECT item_a, item_b, n AS n_baskets FROM item_pairs WHERE n >= 2"""

BUSINESS_SIMILARITY_JACCARD = _with(VALID_REVIEWS) + """,
common_users AS (
  SELECT items[i] AS business_a, items[j] AS business_b, count(*) AS n_common
  FROM user_b, range(1, len(items) + 1) r(i), range(1, len(items) + 1) q(j)
  WHERE i < j GROUP BY ALL HAVING count(*) >= 3
)
SELECT c.business_a, c.business_b, c.n_common, a.n AS n_a, b.n AS n_b,
  c.n_common / (a.n + b.n - c.n_common) AS jaccard
FROM common_users c
JOIN (SELECT basket_id, len(items) AS n FROM business_b) a ON a.basket_id = c.business_a
JOIN (SELECT basket_id, len(items) AS n FROM business_b) b ON b.basket_id = c.business_b"""

KINDS = """
kinds AS (
  SELECT 'user' AS kind, basket_id, items FROM user_b
  UNION ALL SELECT 'business', basket_id, items FROM business_b
  UNION ALL SELECT 'daily', basket_id, items FROM daily
)
"""

ITEM_BASKET_COUNTS = _with(PARSED_TILL_LINES, VALID_REVIEWS, KINDS) + """
SELECT kind, item, count(*) AS n_baskets,
  count(*) / (SELECT count(*) FROM kinds k2 WHERE k2.kind = e.kind) AS share
FROM (SELECT kind, unnest(items) AS item FROM kinds) e GROUP BY kind, item"""

BASKET_SIZE_DISTRIBUTION = _with(PARSED_TILL_LINES, VALID_REVIEWS, KINDS) + """
SELECT kind, len(items) AS n_items, count(*) AS n_baskets, count(*) * len(items) * (len(items) - 1) // 2 AS n_pairs
FROM kinds GROUP BY kind, len(items)"""

SPLIT_DAY_KEY_AUDIT = _with(PARSED_TILL_LINES) + """,
dated AS (
  SELECT customer, basket_id,
    try_cast(string_split(txn_date, '/')[3] AS INTEGER) AS y,
    try_cast(string_split(txn_date, '/')[1] AS INTEGER) AS m,
    try_cast(string_split(txn_date, '/')[2] AS INTEGER) AS d
  FROM pairs
),
valid_days AS (
  SELECT customer, basket_id, try_strptime(printf('%04d-%02d-%02d', y, m, d), '%Y-%m-%d')::DATE AS txn_day
  FROM dated WHERE y BETWEEN 1 AND 9999 AND m BETWEEN 1 AND 12 AND d BETWEEN 1 AND 31
)
SELECT customer AS customer_id, txn_day, count(DISTINCT basket_id) AS n_keys, count(*) AS n_rows
FROM valid_days WHERE txn_day IS NOT NULL GROUP BY customer, txn_day HAVING count(DISTINCT basket_id) > 1"""

UNKNOWN_PRODUCT_IDS = _with(PARSED_TILL_LINES) + """
SELECT item, count(*) AS n_rows, count(DISTINCT basket_id) AS n_baskets FROM pairs
WHERE item NOT IN (SELECT ltrim(product_id, '0') FROM products) GROUP BY item"""

REPEATED_TILL_LOADS = """
SELECT src_file, count(DISTINCT loaded_ts) AS n_loads, count(*) AS n_rows,
  min(loaded_ts) AS first_loaded_ts, max(loaded_ts) AS last_loaded_ts
FROM till_lines GROUP BY src_file HAVING count(DISTINCT loaded_ts) > 1"""

MINING_SIZE_ESTIMATE = _with(PARSED_TILL_LINES, _son("daily", "0.01", 5)) + """,
per_item AS (
  SELECT chunk, item, count(*) AS n FROM (SELECT chunk, unnest(items) AS item FROM chunked) GROUP BY chunk, item
),
survivors AS (SELECT p.chunk, p.item FROM per_item p JOIN thr USING (chunk) WHERE p.n >= thr.threshold),
per_basket AS (
  SELECT c.chunk, c.basket_id, count(*) AS m
  FROM (SELECT chunk, basket_id, unnest(items) AS item FROM chunked) c
  JOIN survivors s ON s.chunk = c.chunk AND s.item = c.item GROUP BY c.chunk, c.basket_id
)
SELECT t.chunk, t.n_baskets, t.threshold,
  (SELECT count(*) FROM survivors s WHERE s.chunk = t.chunk) AS n_items,
  (SELECT coalesce(sum(m * (m - 1) // 2), 0) FROM per_basket b WHERE b.chunk = t.chunk) AS n_pair_rows
FROM thr t"""

WATCH = """
wsets AS (
  SELECT set_id, domain, list_sort(list_distinct(list_filter(items, lambda x: x IS NOT NULL))) AS itemset
  FROM watch_sets WHERE items IS NOT NULL AND len(list_filter(items, lambda x: x IS NOT NULL)) > 0
),
dom_baskets AS (
  SELECT 'product' AS domain, basket_id, items FROM daily
  UNION ALL SELECT 'business', basket_id, items FROM user_b
),
wmatch AS (
  SELECT w.set_id, b.basket_id FROM wsets w JOIN dom_baskets b ON b.domain = w.domain
  WHERE list_has_all(b.items, w.itemset)
)
"""

MATCH_WATCH_SETS = _with(PARSED_TILL_LINES, VALID_REVIEWS, WATCH) + "\nSELECT set_id, basket_id FROM wmatch"

WATCH_SET_SUPPORT = _with(PARSED_TILL_LINES, VALID_REVIEWS, WATCH) + """
SELECT w.set_id, w.domain, len(w.itemset) AS n_items,
  (SELECT count(*) FROM wmatch m WHERE m.set_id = w.set_id) AS support,
  (SELECT count(*) FROM wmatch m WHERE m.set_id = w.set_id) /
    (SELECT count(*) FROM dom_baskets b WHERE b.domain = w.domain) AS share
FROM wsets w"""

WATCH_SET_MONTHLY_SUPPORT = _with(PARSED_TILL_LINES, VALID_REVIEWS, WATCH) + """,
monthly AS (
  SELECT basket_id, items,
    strftime(try_strptime(printf('%04d-%02d-%02d', 2000 + try_cast(p[3] AS INTEGER), try_cast(p[1] AS INTEGER),
      try_cast(p[2] AS INTEGER)), '%Y-%m-%d'), '%Y-%m') AS month
  FROM (SELECT basket_id, items, string_split(split_part(basket_id, '-', 1), '/') AS p FROM daily)
  WHERE regexp_full_match(p[3], '[0-9]{1,2}') AND try_cast(p[1] AS INTEGER) BETWEEN 1 AND 12
    AND try_cast(p[2] AS INTEGER) BETWEEN 1 AND 31
),
months AS (SELECT DISTINCT month FROM monthly WHERE month IS NOT NULL)
SELECT w.set_id, m.month,
  (SELECT count(*) FROM monthly b WHERE b.month = m.month AND list_has_all(b.items, w.itemset)) AS support
FROM wsets w, months m WHERE w.domain = 'product'"""

EXTENDED = """
dsets AS (SELECT DISTINCT domain, itemset FROM wsets),
extended AS (
  SELECT DISTINCT a.domain, list_append(a.itemset, b.itemset[-1]) AS itemset
  FROM dsets a JOIN dsets b ON a.domain = b.domain AND len(a.itemset) = len(b.itemset)
    AND a.itemset[1:len(a.itemset) - 1] = b.itemset[1:len(b.itemset) - 1] AND a.itemset[-1] < b.itemset[-1]
)
"""

EXTEND_WATCH_SETS = _with(PARSED_TILL_LINES, VALID_REVIEWS, WATCH, EXTENDED) + """
SELECT domain, array_to_string(itemset, ',') AS itemset, len(itemset) AS size FROM extended"""

PRUNE_EXTENDED_WATCH_SETS = _with(PARSED_TILL_LINES, VALID_REVIEWS, WATCH, EXTENDED) + """
SELECT domain, array_to_string(itemset, ',') AS itemset, len(itemset) AS size FROM extended e
WHERE NOT EXISTS (
  SELECT 1 FROM range(1, len(e.itemset) + 1) r(i)
  WHERE NOT EXISTS (SELECT 1 FROM dsets d WHERE d.domain = e.domain
                    AND d.itemset = list_filter(e.itemset, lambda x, j: j <> i)))"""

USERS_HOLDING_BUSINESS_SET = _with(PARSED_TILL_LINES, VALID_REVIEWS, WATCH) + """,
chosen AS (
  SELECT itemset FROM wsets WHERE domain = 'business' AND len(itemset) >= 2 ORDER BY len(itemset) > 2, set_id LIMIT 1
)
SELECT basket_id AS user_id FROM user_b WHERE list_has_all(items, (SELECT itemset FROM chosen))"""

# Query name -> SQL stating its result.
BY_QUERY = {
    "read_till_lines": READ_TILL_LINES,
    "quarantine_till_lines": QUARANTINE_TILL_LINES,
    "export_daily_pairs": EXPORT_DAILY_PAIRS,
    "daily_basket_line_counts": DAILY_BASKET_LINE_COUNTS,
    "qualify_daily_baskets": QUALIFY_DAILY_BASKETS,
    "daily_baskets": DAILY_BASKETS,
    "daily_basket_threshold_profile": DAILY_BASKET_THRESHOLD_PROFILE,
    "frequent_daily_products": FREQUENT_DAILY_PRODUCTS,
    "apriori_frequent_itemsets": FREQUENT_DAILY_PRODUCTS,
    "chunk_thresholds": CHUNK_THRESHOLDS,
    "local_frequent_itemsets": LOCAL_FREQUENT_ITEMSETS,
    "son_candidates": SON_CANDIDATES,
    "candidate_supports": CANDIDATE_SUPPORTS,
    "write_itemset_report": WRITE_ITEMSET_REPORT,
    "frequent_customer_products": FREQUENT_CUSTOMER_PRODUCTS,
    "frequent_itemset_levels": FREQUENT_ITEMSET_LEVELS,
    "ranked_frequent_itemsets": RANKED_FREQUENT_ITEMSETS,
    "frequent_products_relative_support": FREQUENT_PRODUCTS_RELATIVE_SUPPORT,
    "maximal_frequent_itemsets": MAXIMAL_FREQUENT_ITEMSETS,
    "closed_frequent_itemsets": CLOSED_FREQUENT_ITEMSETS,
    "association_rules": ASSOCIATION_RULES,
    "labeled_frequent_products": LABELED_FREQUENT_PRODUCTS,
    "top_frequent_product_pairs": TOP_FREQUENT_PRODUCT_PAIRS,
    "pair_cooccurrence_counts": PAIR_COOCCURRENCE_COUNTS,
    "item_basket_counts": ITEM_BASKET_COUNTS,
    "basket_size_distribution": BASKET_SIZE_DISTRIBUTION,
    "split_day_key_audit": SPLIT_DAY_KEY_AUDIT,
    "unknown_product_ids": UNKNOWN_PRODUCT_IDS,
    "repeated_till_loads": REPEATED_TILL_LOADS,
    "mining_size_estimate": MINING_SIZE_ESTIMATE,
    "match_watch_sets": MATCH_WATCH_SETS,
    "watch_set_support": WATCH_SET_SUPPORT,
    "watch_set_monthly_support": WATCH_SET_MONTHLY_SUPPORT,
    "extend_watch_sets": EXTEND_WATCH_SETS,
    "prune_extended_watch_sets": PRUNE_EXTENDED_WATCH_SETS,
}


def _report(candidates: str, frequent: str) -> str:
    """Report rows ``(line_no, line)`` from CTEs of candidate and frequent itemsets with ``size``."""
    fmt = "'(''' || array_to_string(itemset, ''', ''') || ''')'"
    return f""",
cand_lines AS (SELECT size, string_agg({fmt}, ',' ORDER BY itemset) AS line FROM {candidates} GROUP BY size),
freq_lines AS (SELECT size, string_agg({fmt}, ',' ORDER BY itemset) AS line FROM {frequent} GROUP BY size),
cl AS (SELECT row_number() OVER (ORDER BY size) AS r, line FROM cand_lines),
fl AS (SELECT row_number() OVER (ORDER BY size) AS r, line FROM freq_lines),
nc AS (SELECT count(*) AS n FROM cl),
nf AS (SELECT count(*) AS n FROM fl)
SELECT 1 AS line_no, 'Candidates:' AS line
UNION ALL SELECT 2 * r, line FROM cl
UNION ALL SELECT 2 * r + 1, '' FROM cl
UNION ALL SELECT 2 + 2 * (SELECT n FROM nc), 'Frequent Itemsets:'
UNION ALL SELECT 2 * (SELECT n FROM nc) + 2 * r + 1, line FROM fl
UNION ALL SELECT 2 * (SELECT n FROM nc) + 2 * r + 2, '' FROM fl WHERE r < (SELECT n FROM nf)
UNION ALL SELECT 3 + 2 * (SELECT n FROM nc), '' WHERE (SELECT n FROM nf) = 0"""


_FREQ_CAND = """,
freq_cand AS (SELECT itemset, size FROM cand WHERE support >= (SELECT s FROM sup))"""

BUSINESS_SET_REPORT = _with(VALID_REVIEWS, _son("user_b", "0.02", 2)) + _FREQ_CAND + _report("cand", "freq_cand")
USER_SET_REPORT = _with(VALID_REVIEWS, _son("business_b", "0.15", 2)) + _FREQ_CAND + _report("cand", "freq_cand")
DAILY_PRODUCT_REPORT = _with(PARSED_TILL_LINES, _son("daily", "0.01", 5)) + _FREQ_CAND + _report("cand", "freq_cand")

FREQUENT_PRODUCTS_BY_MONTH = _with(PARSED_TILL_LINES) + """,
monthly AS (
  SELECT basket_id, items,
    strftime(try_strptime(printf('%04d-%02d-%02d', 2000 + try_cast(p[3] AS INTEGER), try_cast(p[1] AS INTEGER),
      try_cast(p[2] AS INTEGER)), '%Y-%m-%d'), '%Y-%m') AS month
  FROM (SELECT basket_id, items, string_split(split_part(basket_id, '-', 1), '/') AS p FROM daily)
  WHERE regexp_full_match(p[3], '[0-9]{1,2}') AND try_cast(p[1] AS INTEGER) BETWEEN 1 AND 12
    AND try_cast(p[2] AS INTEGER) BETWEEN 1 AND 31
),
mb AS (SELECT * FROM monthly WHERE month IS NOT NULL),
sup AS (
  SELECT greatest(20, CAST(ceil(((SELECT count(*) FROM mb) + count(DISTINCT month) - 1) // count(DISTINCT month)
    * CAST('0.01' AS DECIMAL(18, 6))) AS BIGINT)) AS s FROM mb
),
mocc(month, itemset, rest) AS (
  SELECT month, [items[i]], items[i + 1:] FROM mb, range(1, len(items) + 1) r(i)
  UNION ALL
  SELECT o.month, list_append(o.itemset, o.rest[j]), o.rest[j + 1:]
  FROM mocc o, range(1, len(o.rest) + 1) r(j)
  WHERE (o.month, o.itemset) IN (
    SELECT (month, itemset) FROM mocc GROUP BY month, itemset HAVING count(*) >= (SELECT s FROM sup))
)
SELECT month, array_to_string(itemset, ',') AS itemset, len(itemset) AS size, count(*) AS support
FROM mocc GROUP BY month, itemset HAVING count(*) >= (SELECT s FROM sup)"""

BY_QUERY.update({
    "daily_product_report": DAILY_PRODUCT_REPORT,
    "frequent_products_by_month": FREQUENT_PRODUCTS_BY_MONTH,
})

FREQUENT_SUBCLASS_SETS = _with(PARSED_TILL_LINES) + """,
subclass_b AS (
  SELECT p.basket_id, list_sort(list_distinct(list(c.subclass))) AS items
  FROM pairs p JOIN products c ON ltrim(c.product_id, '0') = p.item
  WHERE p.basket_id IN (SELECT basket_id FROM row_counts WHERE n_rows > 4)
  GROUP BY p.basket_id
),
""" + _frequent("subclass_b", "0.3").strip() + """
SELECT array_to_string(itemset, ',') AS itemset, size, support FROM freq"""

BY_QUERY["frequent_subclass_sets"] = FREQUENT_SUBCLASS_SETS
