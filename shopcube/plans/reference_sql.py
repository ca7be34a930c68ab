"""Reference SQL (DuckDB dialect) stating what the reports return.

Each constant is a complete query over the exports registered as views under their
names (product_feed, customer_feed, order_line_feed, order_requests, item_requests).
The test suite runs them in DuckDB and compares with the Spark jobs, so the SQL is
written from the definitions, not from the Spark plans.
"""

# Shared building blocks: the built tables, dimensions and facts.
_ORDER_TABLES = r"""
order_headers AS (
  SELECT DISTINCT order_number, order_create_date, order_status_code, billing_currency,
         customer_city_id FROM order_line_feed),
order_totals AS (
  SELECT order_number, CAST(SUM(quantity) AS BIGINT) AS total_line_items,
         CAST(SUM(line_item_total) AS DECIMAL(19,4)) AS saved_total
  FROM order_line_feed GROUP BY order_number),
order_group_t AS (
  SELECT h.*, t.total_line_items, t.saved_total
  FROM order_headers h JOIN order_totals t ON h.order_number = t.order_number),
order_item_t AS (
  SELECT DISTINCT order_item_number, order_number, product_group, variant_code, quantity,
         line_item_total FROM order_line_feed)
"""

_BASE_TABLES = r"""
customer_t AS (
  SELECT DISTINCT id AS customer_city_id, gender, first_name, last_name, date_registered, city
  FROM customer_feed),
location_city_t AS (SELECT DISTINCT city, county FROM customer_feed),
location_county_t AS (SELECT DISTINCT county, region FROM customer_feed),
location_region_t AS (SELECT DISTINCT region, country FROM customer_feed),
clean_product AS (
  SELECT product_group, product_code, variant_code, name,
         CASE WHEN rtrim(cup) <> '' THEN cup END AS cup,
         CASE WHEN rtrim(size) = '0' THEN '00' WHEN rtrim(size) <> '' THEN size END AS size,
         CASE WHEN rtrim(leg_length) <> '' THEN leg_length END AS leg_length,
         CASE WHEN rtrim(colour) <> '' THEN colour END AS colour,
         price, description
  FROM product_feed WHERE product_code IS NOT NULL),
product_detail_t AS (
  SELECT DISTINCT variant_code, product_code, cup, size, leg_length, colour, price
  FROM clean_product),
product_group_t AS (SELECT DISTINCT product_group, variant_code FROM product_feed)
"""

_MODEL = r"""
order_dimension AS (
  SELECT order_number, order_create_date, order_status_code, customer_city_id,
         CAST(day(order_create_date) AS VARCHAR) AS day,
         strftime(order_create_date, '%B') AS month,
         strftime(order_create_date, '%Y') AS year,
         CAST(quarter(order_create_date) AS VARCHAR) AS quarter
  FROM order_headers),
customer_dimension AS (
  SELECT DISTINCT c.customer_city_id, c.city, lc.county, lco.region, lr.country
  FROM customer_t c
  JOIN location_city_t lc ON c.city = lc.city
  JOIN location_county_t lco ON lc.county = lco.county
  JOIN location_region_t lr ON lco.region = lr.region),
product_dimension AS (
  SELECT DISTINCT g.product_group, g.variant_code, d.product_code
  FROM product_group_t g
  JOIN (SELECT DISTINCT variant_code, product_code FROM product_detail_t) d
    ON g.variant_code = d.variant_code
  JOIN (SELECT DISTINCT product_code FROM clean_product) p ON d.product_code = p.product_code),
order_facts AS (
  SELECT o.order_number, o.order_status_code, o.day, o.month, o.year, o.quarter,
         o.customer_city_id, cd.city, cd.region, cd.country
  FROM order_dimension o LEFT JOIN customer_dimension cd
    ON o.customer_city_id = cd.customer_city_id),
line_facts AS (
  SELECT i.order_item_number, i.order_number, o.order_status_code, o.day, o.month, o.year,
         o.quarter, o.customer_city_id, i.product_group, i.variant_code, i.quantity,
         i.line_item_total
  FROM order_item_t i JOIN order_dimension o ON i.order_number = o.order_number),
line_product_facts AS (
  SELECT l.order_item_number, l.order_number, l.order_status_code, l.day, l.month, l.year,
         l.quarter, l.product_group, pd.product_code, false AS is_unknown, l.quantity,
         l.line_item_total
  FROM line_facts l JOIN product_dimension pd
    ON l.product_group = pd.product_group AND l.variant_code = pd.variant_code
  UNION ALL
  SELECT l.order_item_number, l.order_number, l.order_status_code, l.day, l.month, l.year,
         l.quarter, 'Unknown', 'Unknown', true, l.quantity, l.line_item_total
  FROM line_facts l WHERE l.product_group IS NULL OR l.variant_code IS NULL)
"""

_TABLES = ",\n".join(part.strip() for part in (_ORDER_TABLES, _BASE_TABLES, _MODEL))
WITH = "WITH " + _TABLES.strip() + "\n"

ORDERS_UNITS_SALES_BY_COUNTRY_YEAR_STATUS = WITH + r""",
o AS (SELECT country, year, order_status_code, COUNT(*) AS orders FROM order_facts GROUP BY ALL),
l AS (SELECT p.country, l.year, l.order_status_code, CAST(SUM(l.quantity) AS BIGINT) AS units,
             CAST(SUM(l.line_item_total) AS DOUBLE) AS sales
      FROM line_facts l JOIN (SELECT DISTINCT order_number, country FROM order_facts) p
        ON l.order_number = p.order_number GROUP BY ALL)
SELECT o.country, o.year, o.order_status_code, o.orders, l.units, l.sales,
       o.orders / SUM(o.orders) OVER (PARTITION BY o.country, o.year) AS share
FROM o LEFT JOIN l ON o.country IS NOT DISTINCT FROM l.country
  AND o.year IS NOT DISTINCT FROM l.year
  AND o.order_status_code IS NOT DISTINCT FROM l.order_status_code
"""

NUMBER_OF_ORDERS_BY_STATUS = WITH + r"""
SELECT order_status_code, COUNT(*) AS orders FROM order_group_t GROUP BY ALL
"""

PRODUCT_QUANTITY_BY_GROUP = WITH + r"""
SELECT product_group, is_unknown, CAST(SUM(quantity) AS BIGINT) AS units,
       CAST(SUM(line_item_total) AS DOUBLE) AS sales
FROM line_product_facts GROUP BY ALL
"""

SALES_VALUE_BY_PRODUCT_CODE = WITH + r"""
SELECT product_code, is_unknown, CAST(SUM(line_item_total) AS DOUBLE) AS sales,
       CAST(SUM(quantity) AS BIGINT) AS units
FROM line_product_facts GROUP BY ALL
"""

UNITS_BY_REGION_THROUGH_ORDERS = WITH + r"""
SELECT p.country, p.region, CAST(SUM(l.quantity) AS BIGINT) AS units,
       CAST(SUM(l.line_item_total) AS DOUBLE) AS sales
FROM line_facts l JOIN (SELECT DISTINCT order_number, country, region FROM order_facts) p
  ON l.order_number = p.order_number
GROUP BY ALL
"""

ORDERS_REPEATED_BY_PRODUCT_GROUP = WITH + r""",
g AS (SELECT DISTINCT product_group, false AS is_unknown FROM product_dimension
      UNION ALL SELECT 'Unknown', true),
s AS (SELECT order_status_code, COUNT(*) AS orders FROM order_facts GROUP BY ALL),
u AS (SELECT product_group, is_unknown, order_status_code, CAST(SUM(quantity) AS BIGINT) AS units
      FROM line_product_facts GROUP BY ALL)
SELECT g.product_group, g.is_unknown, s.order_status_code, s.orders, u.units
FROM g CROSS JOIN s LEFT JOIN u ON g.product_group = u.product_group
  AND g.is_unknown = u.is_unknown AND s.order_status_code IS NOT DISTINCT FROM u.order_status_code
"""

DRILL_ACROSS_COUNTRY_MONTH = WITH + r""",
o AS (SELECT country, month, COUNT(*) AS orders FROM order_facts GROUP BY ALL),
l AS (SELECT p.country, l.month, CAST(SUM(l.quantity) AS BIGINT) AS units,
             CAST(SUM(l.line_item_total) AS DOUBLE) AS sales
      FROM line_facts l JOIN (SELECT DISTINCT order_number, country FROM order_facts) p
        ON l.order_number = p.order_number GROUP BY ALL)
SELECT COALESCE(o.country, l.country) AS country, COALESCE(o.month, l.month) AS month,
       o.orders, l.units, l.sales
FROM o FULL JOIN l ON o.country IS NOT DISTINCT FROM l.country
  AND o.month IS NOT DISTINCT FROM l.month
"""

FILTERED_ORDERS_BY_MONTH = WITH + r""",
a AS (SELECT month, COUNT(*) AS all_orders FROM order_facts GROUP BY ALL),
o AS (SELECT month, COUNT(*) AS orders FROM order_facts WHERE order_status_code IN (2) GROUP BY ALL),
l AS (SELECT month, CAST(SUM(quantity) AS BIGINT) AS units,
             CAST(SUM(line_item_total) AS DOUBLE) AS sales
      FROM line_facts WHERE order_status_code IN (2) GROUP BY ALL)
SELECT o.month, o.orders, l.units, l.sales, o.orders / a.all_orders AS share
FROM o JOIN a ON o.month IS NOT DISTINCT FROM a.month
LEFT JOIN l ON o.month IS NOT DISTINCT FROM l.month
"""

AVERAGE_ORDER_VALUE_BY_COUNTRY = WITH + r""",
o AS (SELECT country, COUNT(*) AS orders FROM order_facts GROUP BY ALL),
l AS (SELECT p.country, CAST(SUM(l.line_item_total) AS DOUBLE) AS sales
      FROM line_facts l JOIN (SELECT DISTINCT order_number, country FROM order_facts) p
        ON l.order_number = p.order_number GROUP BY ALL)
SELECT o.country, o.orders, COALESCE(l.sales, 0.0) AS sales,
       COALESCE(l.sales, 0.0) / o.orders AS avg_order_value
FROM o LEFT JOIN l ON o.country IS NOT DISTINCT FROM l.country
"""

SALES_BY_CITY_QUARTER = WITH + r""",
o AS (SELECT country, region, city, year, quarter, COUNT(*) AS orders FROM order_facts GROUP BY ALL),
l AS (SELECT p.country, p.region, p.city, l.year, l.quarter, CAST(SUM(l.quantity) AS BIGINT) AS units,
             CAST(SUM(l.line_item_total) AS DOUBLE) AS sales
      FROM line_facts l
      JOIN (SELECT DISTINCT order_number, country, region, city FROM order_facts) p
        ON l.order_number = p.order_number GROUP BY ALL)
SELECT o.*, l.units, l.sales
FROM o LEFT JOIN l ON o.country IS NOT DISTINCT FROM l.country
  AND o.region IS NOT DISTINCT FROM l.region AND o.city IS NOT DISTINCT FROM l.city
  AND o.year IS NOT DISTINCT FROM l.year AND o.quarter IS NOT DISTINCT FROM l.quarter
"""

CUBE_CELLS_COUNTRY_YEAR_STATUS = WITH + r""",
o AS (SELECT country, year, order_status_code,
             GROUPING(country) = 1 AS all_country, GROUPING(year) = 1 AS all_year,
             GROUPING(order_status_code) = 1 AS all_status, COUNT(*) AS orders
      FROM order_facts GROUP BY CUBE (country, year, order_status_code)),
l AS (SELECT p.country, l.year, l.order_status_code,
             GROUPING(p.country) = 1 AS all_country, GROUPING(l.year) = 1 AS all_year,
             GROUPING(l.order_status_code) = 1 AS all_status,
             CAST(SUM(l.quantity) AS BIGINT) AS units, CAST(SUM(l.line_item_total) AS DOUBLE) AS sales
      FROM line_facts l JOIN (SELECT DISTINCT order_number, country FROM order_facts) p
        ON l.order_number = p.order_number
      GROUP BY CUBE (p.country, l.year, l.order_status_code))
SELECT COALESCE(o.country, l.country) AS country, COALESCE(o.year, l.year) AS year,
       COALESCE(o.order_status_code, l.order_status_code) AS order_status_code,
       COALESCE(o.all_country, l.all_country) AS all_country,
       COALESCE(o.all_year, l.all_year) AS all_year,
       COALESCE(o.all_status, l.all_status) AS all_status, o.orders, l.units, l.sales
FROM o FULL JOIN l ON o.country IS NOT DISTINCT FROM l.country
  AND o.year IS NOT DISTINCT FROM l.year
  AND o.order_status_code IS NOT DISTINCT FROM l.order_status_code
  AND o.all_country = l.all_country AND o.all_year = l.all_year AND o.all_status = l.all_status
"""

ROLLUP_TIME = WITH + r""",
o AS (SELECT GROUPING(year) + GROUPING(quarter) + GROUPING(month) + GROUPING(day) AS g,
             year, quarter, month, day, COUNT(*) AS orders
      FROM order_dimension GROUP BY ROLLUP (year, quarter, month, day)),
l AS (SELECT GROUPING(year) + GROUPING(quarter) + GROUPING(month) + GROUPING(day) AS g,
             year, quarter, month, day, CAST(SUM(quantity) AS BIGINT) AS units,
             CAST(SUM(line_item_total) AS DOUBLE) AS sales
      FROM line_facts GROUP BY ROLLUP (year, quarter, month, day))
SELECT CAST(4 - o.g AS INT) AS level, o.year, o.quarter, o.month, o.day, o.orders, l.units, l.sales
FROM o LEFT JOIN l ON o.g = l.g AND o.year IS NOT DISTINCT FROM l.year
  AND o.quarter IS NOT DISTINCT FROM l.quarter AND o.month IS NOT DISTINCT FROM l.month
  AND o.day IS NOT DISTINCT FROM l.day
"""

ROLLUP_LOCATION = WITH + r""",
o AS (SELECT GROUPING(country) + GROUPING(region) + GROUPING(city) + GROUPING(customer_city_id) AS g,
             country, region, city, customer_city_id, COUNT(*) AS orders
      FROM order_facts GROUP BY ROLLUP (country, region, city, customer_city_id)),
l AS (SELECT GROUPING(p.country) + GROUPING(p.region) + GROUPING(p.city) + GROUPING(p.customer_city_id) AS g,
             p.country, p.region, p.city, p.customer_city_id,
             CAST(SUM(l.quantity) AS BIGINT) AS units, CAST(SUM(l.line_item_total) AS DOUBLE) AS sales
      FROM line_facts l
      JOIN (SELECT DISTINCT order_number, country, region, city, customer_city_id FROM order_facts) p
        ON l.order_number = p.order_number
      GROUP BY ROLLUP (p.country, p.region, p.city, p.customer_city_id))
SELECT CAST(4 - o.g AS INT) AS level, o.country, o.region, o.city, o.customer_city_id,
       o.orders, l.units, l.sales
FROM o LEFT JOIN l ON o.g = l.g AND o.country IS NOT DISTINCT FROM l.country
  AND o.region IS NOT DISTINCT FROM l.region AND o.city IS NOT DISTINCT FROM l.city
  AND o.customer_city_id IS NOT DISTINCT FROM l.customer_city_id
"""

ROLLUP_PRODUCT = WITH + r""",
t AS (SELECT COUNT(*) AS orders FROM order_facts),
l AS (SELECT 0 AS level, NULL::VARCHAR AS product_group, NULL::BOOLEAN AS is_unknown,
             NULL::VARCHAR AS product_code, SUM(quantity) AS u, SUM(line_item_total) AS s
      FROM line_product_facts
      UNION ALL
      SELECT 1, product_group, is_unknown, NULL, SUM(quantity), SUM(line_item_total)
      FROM line_product_facts GROUP BY product_group, is_unknown
      UNION ALL
      SELECT 2, product_group, is_unknown, product_code, SUM(quantity), SUM(line_item_total)
      FROM line_product_facts GROUP BY product_group, is_unknown, product_code)
SELECT CAST(level AS INT) AS level, product_group, is_unknown, product_code,
       CAST(u AS BIGINT) AS units, CAST(s AS DOUBLE) AS sales, t.orders
FROM l CROSS JOIN t
"""

ORDER_STATUS_SHARE = WITH + r""",
o AS (SELECT year, order_status_code, COUNT(*) AS orders FROM order_dimension GROUP BY ALL)
SELECT year, order_status_code, orders, orders / SUM(orders) OVER (PARTITION BY year) AS share FROM o
"""

SHARE_OF_TOTAL_ORDERS = WITH + r""",
o AS (SELECT country, order_status_code, COUNT(*) AS orders FROM order_facts GROUP BY ALL)
SELECT country, order_status_code, orders, orders / SUM(orders) OVER () AS share FROM o
"""

DENSE_STATUS_CELLS = WITH + r""",
g AS (SELECT r.region, s.order_status_code
      FROM (SELECT DISTINCT region FROM customer_dimension) r
      CROSS JOIN (SELECT DISTINCT order_status_code FROM order_facts) s),
o AS (SELECT region, order_status_code, COUNT(*) AS orders FROM order_facts GROUP BY ALL),
l AS (SELECT p.region, l.order_status_code, CAST(SUM(l.quantity) AS BIGINT) AS units,
             CAST(SUM(l.line_item_total) AS DOUBLE) AS sales
      FROM line_facts l JOIN (SELECT DISTINCT order_number, region FROM order_facts) p
        ON l.order_number = p.order_number GROUP BY ALL),
c AS (SELECT g.region, g.order_status_code, o.orders, l.units, l.sales
      FROM g LEFT JOIN o ON g.region IS NOT DISTINCT FROM o.region
        AND g.order_status_code IS NOT DISTINCT FROM o.order_status_code
      LEFT JOIN l ON g.region IS NOT DISTINCT FROM l.region
        AND g.order_status_code IS NOT DISTINCT FROM l.order_status_code)
SELECT region, order_status_code, orders, units, sales,
       CASE WHEN orders IS NULL THEN 0.0
            ELSE orders / SUM(orders) OVER (PARTITION BY region) END AS share
FROM c
"""

STATUS_SHARE_REPORT = WITH + r""",
o AS (SELECT country, order_status_code, COUNT(*) AS orders FROM order_facts GROUP BY ALL),
s AS (SELECT country, order_status_code, orders,
             orders / SUM(orders) OVER (PARTITION BY country) AS share FROM o)
SELECT *, CAST(ROUND(CAST(share AS DECIMAL(38,10)) * 100, 2) AS DECIMAL(38,2))::VARCHAR || '%' AS share_text
FROM s
"""

MONTHLY_SALES_BY_REGION_AND_GROUP = WITH + r"""
SELECT l.year, l.month, p.region, l.product_group, l.is_unknown,
       CAST(SUM(l.quantity) AS BIGINT) AS units, CAST(SUM(l.line_item_total) AS DOUBLE) AS sales
FROM line_product_facts l JOIN (SELECT DISTINCT order_number, region FROM order_facts) p
  ON l.order_number = p.order_number
GROUP BY ALL
"""

CUSTOMER_ORDER_SUMMARY = WITH + r""",
o AS (SELECT customer_city_id, COUNT(*) AS orders, MIN(order_create_date) AS first_order,
             MAX(order_create_date) AS last_order
      FROM order_group_t WHERE customer_city_id IS NOT NULL GROUP BY ALL),
l AS (SELECT h.customer_city_id, CAST(SUM(i.quantity) AS BIGINT) AS units,
             CAST(SUM(i.line_item_total) AS DOUBLE) AS sales
      FROM order_group_t h JOIN order_item_t i ON h.order_number = i.order_number
      WHERE h.customer_city_id IS NOT NULL GROUP BY ALL)
SELECT o.customer_city_id, o.orders, l.units, l.sales, o.first_order, o.last_order
FROM o LEFT JOIN l ON o.customer_city_id = l.customer_city_id
"""

SALES_BY_BILLING_CURRENCY = WITH + r"""
SELECT h.billing_currency, strftime(h.order_create_date, '%Y') AS year,
       COUNT(DISTINCT i.order_number) AS orders, CAST(SUM(i.quantity) AS BIGINT) AS units,
       CAST(SUM(i.line_item_total) AS DOUBLE) AS sales
FROM order_item_t i JOIN order_group_t h ON i.order_number = h.order_number
GROUP BY ALL
"""

CUSTOMER_DIMENSION = WITH + "SELECT * FROM customer_dimension"
PRODUCT_DIMENSION = WITH + "SELECT * FROM product_dimension"
ORDER_DIMENSION = WITH + "SELECT * FROM order_dimension"
ORDER_FACTS = WITH + "SELECT * FROM order_facts"
LINE_FACTS = WITH + "SELECT * FROM line_facts"
LINE_PRODUCT_FACTS = WITH + "SELECT * FROM line_product_facts"
LOCATION_REGION_TABLE = WITH + "SELECT * FROM location_region_t"
LOCATION_COUNTY_TABLE = WITH + "SELECT * FROM location_county_t"
LOCATION_CITY_TABLE = WITH + "SELECT * FROM location_city_t"
CUSTOMER_TABLE = WITH + "SELECT * FROM customer_t"
ORDER_GROUP_TABLE = WITH + "SELECT * FROM order_group_t"
ORDER_ITEM_TABLE = WITH + "SELECT * FROM order_item_t"
PRODUCT_DETAIL_TABLE = WITH + "SELECT * FROM product_detail_t"
PRODUCT_GROUP_TABLE = WITH + "SELECT * FROM product_group_t"

# Catalogue: feature tokens split on the literal pipe, trimmed of spaces only.
_TOKENS = r"""
pairs AS (SELECT DISTINCT product_code, COALESCE(features, '') AS features FROM product_feed),
feature_tokens AS (
  SELECT product_code, features, CAST(g.i AS INT) AS pos,
         trim(string_split(features, '|')[g.i], ' ') AS token
  FROM pairs CROSS JOIN LATERAL generate_series(1, len(string_split(features, '|'))) AS g(i)),
labels AS (
  SELECT token,
    (contains(l, 'lining') OR contains(l, 'lined') OR contains(l, '%')) AS composition,
    ((contains(l, 'available in') AND NOT (contains(l, 'size') OR contains(l, 'online') OR contains(l, 'also')))
     OR (contains(l, 'colour') AND NOT (contains(l, 'sale') OR contains(l, 'photo')))
     OR contains(l, 'choose from burgundy') OR contains(l, 'choose from either blue or pink')
     OR contains(l, 'denim marl.') OR contains(l, 'hot pink.') OR contains(l, 'pink.')
     OR contains(l, 'pale pink/') OR l = 'navy.') AS colour,
    ((contains(l, 'age') OR contains(l, 'months') OR contains(l, 'mths') OR contains(l, 'birth')
      OR contains(l, 'years') OR contains(l, 'month'))
     AND NOT (contains(l, 'page') OR contains(l, 'luggage') OR contains(l, 'colour')
              OR contains(l, 'storage') OR contains(l, 'pregnancy'))) AS age,
    (contains(l, 'minutes') OR contains(l, 'mins')) AS time,
    (contains(l, 'kg') AND contains(l, 'weigh')) AS weight,
    ((contains(l, 'cm') OR contains(l, 'quot') OR contains(l, 'square') OR contains(l, 'size')
      OR contains(l, 'metres') OR contains(l, 'mm'))
     AND NOT (contains(l, 'fit') OR contains(l, 'love') OR contains(l, 'toy')
              OR contains(l, 'trimester'))) AS length_size
  FROM (SELECT DISTINCT token, lower(token) AS l FROM feature_tokens)),
labelled AS (
  SELECT labels.*, NOT (composition OR colour OR age OR time OR weight OR length_size)
         AND token <> '' AS is_description FROM labels)
"""

WITH_TOKENS = "WITH " + _TOKENS.strip() + "\n"

FEATURE_TOKENS = WITH_TOKENS + "SELECT * FROM feature_tokens"
FEATURE_TOKEN_LABELS = WITH_TOKENS + "SELECT * FROM labelled"

PRODUCT_FEATURES = WITH_TOKENS + r""",
t AS (SELECT f.product_code, f.features, f.pos, f.token, l.* EXCLUDE (token)
      FROM feature_tokens f JOIN labelled l ON f.token = l.token
      WHERE f.product_code IS NOT NULL)
SELECT product_code,
  string_agg(CASE WHEN composition THEN token END, ' ' ORDER BY features, pos) AS composition_feature,
  string_agg(CASE WHEN colour THEN token END, ' ' ORDER BY features, pos) AS colour_feature,
  string_agg(CASE WHEN age THEN token END, ' ' ORDER BY features, pos) AS age_feature,
  string_agg(CASE WHEN time THEN token END, ' ' ORDER BY features, pos) AS time_feature,
  string_agg(CASE WHEN weight THEN token END, ' ' ORDER BY features, pos) AS weight_feature,
  string_agg(CASE WHEN length_size THEN token END, ' ' ORDER BY features, pos) AS length_size_feature,
  string_agg(CASE WHEN is_description THEN token END, ' ' ORDER BY features, pos) AS description_feature
FROM t GROUP BY product_code
"""

CLEAN_PRODUCT_ROWS = "WITH pf AS (" + PRODUCT_FEATURES + "),\n" + _TABLES.strip() + r"""
SELECT c.product_group, c.product_code, c.variant_code, c.name, c.cup, c.size, c.leg_length,
       c.colour, c.price, c.description, pf.* EXCLUDE (product_code)
FROM clean_product c JOIN pf ON c.product_code = pf.product_code
"""

PRODUCT_INFO_TABLE = "WITH pf AS (" + PRODUCT_FEATURES + r""")
SELECT n.product_code, n.name, n.description, pf.* EXCLUDE (product_code)
FROM (SELECT DISTINCT product_code, name, description FROM product_feed
      WHERE product_code IS NOT NULL) n
JOIN pf ON n.product_code = pf.product_code
"""

FEATURE_ROW_COUNT_GUARD = "WITH c AS (" + CLEAN_PRODUCT_ROWS + r""")
SELECT (SELECT COUNT(*) FROM product_feed) AS input_rows, (SELECT COUNT(*) FROM c) AS output_rows,
       (SELECT COUNT(*) FROM product_feed) = (SELECT COUNT(*) FROM c) AS passed
"""

UNTAGGED_TOKEN_FREQUENCY = WITH_TOKENS + r""",
s AS (SELECT f.token, COUNT(DISTINCT f.product_code) AS products, COUNT(*) AS occurrences
      FROM feature_tokens f JOIN labelled l ON f.token = l.token
      WHERE l.is_description GROUP BY f.token)
SELECT CAST(row_number() OVER (ORDER BY products DESC, occurrences DESC, token) AS INT) AS rank,
       token, products, occurrences
FROM s ORDER BY rank LIMIT 100
"""

CATALOGUE_ATTRIBUTE_PROFILE = r"""
WITH c AS (
  SELECT cup, size, leg_length, colour,
         CASE WHEN rtrim(cup) <> '' THEN cup END AS c_cup,
         CASE WHEN rtrim(size) = '0' THEN '00' WHEN rtrim(size) <> '' THEN size END AS c_size,
         CASE WHEN rtrim(leg_length) <> '' THEN leg_length END AS c_leg_length,
         CASE WHEN rtrim(colour) <> '' THEN colour END AS c_colour
  FROM product_feed)
SELECT 'cup' AS attribute, COUNT(*) FILTER (WHERE cup IS NULL) AS null_rows,
       COUNT(*) FILTER (WHERE rtrim(cup) = '') AS blank_rows,
       COUNT(*) FILTER (WHERE rtrim(cup) <> '' AND (cup LIKE ' %' OR cup LIKE '% ')) AS padded_rows,
       COUNT(DISTINCT c_cup) AS clean_values FROM c
UNION ALL
SELECT 'size', COUNT(*) FILTER (WHERE size IS NULL), COUNT(*) FILTER (WHERE rtrim(size) = ''),
       COUNT(*) FILTER (WHERE rtrim(size) <> '' AND (size LIKE ' %' OR size LIKE '% ')),
       COUNT(DISTINCT c_size) FROM c
UNION ALL
SELECT 'leg_length', COUNT(*) FILTER (WHERE leg_length IS NULL), COUNT(*) FILTER (WHERE rtrim(leg_length) = ''),
       COUNT(*) FILTER (WHERE rtrim(leg_length) <> '' AND (leg_length LIKE ' %' OR leg_length LIKE '% ')),
       COUNT(DISTINCT c_leg_length) FROM c
UNION ALL
SELECT 'colour', COUNT(*) FILTER (WHERE colour IS NULL), COUNT(*) FILTER (WHERE rtrim(colour) = ''),
       COUNT(*) FILTER (WHERE rtrim(colour) <> '' AND (colour LIKE ' %' OR colour LIKE '% ')),
       COUNT(DISTINCT c_colour) FROM c
"""

VARIANT_MULTI_GROUP = r"""
WITH p AS (SELECT DISTINCT product_group, variant_code FROM product_feed)
SELECT variant_code, COUNT(*) AS n_groups,
       list_sort(list_distinct(list(product_group) FILTER (WHERE product_group IS NOT NULL))) AS groups
FROM p GROUP BY variant_code HAVING COUNT(*) >= 2
"""

# Audit checks over the built tables.
CHECK_PRIMARY_KEYS = WITH + r""",
pf AS (SELECT DISTINCT product_code FROM clean_product),
k AS (
  SELECT 'location_region' AS table_name, [region] AS key_parts, COUNT(*) AS rows FROM location_region_t GROUP BY region
  UNION ALL SELECT 'location_county', [county], COUNT(*) FROM location_county_t GROUP BY county
  UNION ALL SELECT 'location_city', [city], COUNT(*) FROM location_city_t GROUP BY city
  UNION ALL SELECT 'customer', [CAST(customer_city_id AS VARCHAR)], COUNT(*) FROM customer_t GROUP BY customer_city_id
  UNION ALL SELECT 'order_group', [order_number], COUNT(*) FROM order_group_t GROUP BY order_number
  UNION ALL SELECT 'product_info', [product_code], COUNT(*)
            FROM (SELECT DISTINCT product_code, name, description FROM clean_product) GROUP BY product_code
  UNION ALL SELECT 'product_detail', [variant_code], COUNT(*) FROM product_detail_t GROUP BY variant_code
  UNION ALL SELECT 'product_group', [product_group, variant_code], COUNT(*) FROM product_group_t GROUP BY product_group, variant_code
  UNION ALL SELECT 'order_item', [order_item_number], COUNT(*) FROM order_item_t GROUP BY order_item_number)
SELECT * FROM k WHERE rows > 1 OR list_count(key_parts) < len(key_parts)
"""

CHECK_ORDER_NUMBERS = r"""
SELECT order_number, COUNT(*) AS lines FROM order_line_feed GROUP BY order_number
HAVING NOT COALESCE(contains(lower(order_number), 'or\') AND length(trim(order_number, ' ')) = 14
                    AND substring(trim(order_number, ' '), 12, 1) = '\', false)
"""

CHECK_ITEM_NUMBERS = r"""
SELECT order_item_number, order_number, COUNT(*) AS lines FROM order_line_feed
GROUP BY order_item_number, order_number
HAVING NOT COALESCE(contains(lower(order_item_number), lower(trim(order_number, ' '))), false)
"""

DUPLICATE_ORDER_LINES = r"""
SELECT *, COUNT(*) AS copies FROM order_line_feed GROUP BY ALL HAVING COUNT(*) > 1
"""

CHECK_DEPENDENCIES = r"""
WITH d AS (
  SELECT 'customer_feed.id->gender,first_name,last_name,date_registered,city' AS dependency,
         CAST(id AS VARCHAR) AS lhs_value, COUNT(*) AS n_values
  FROM (SELECT DISTINCT id, gender, first_name, last_name, date_registered, city FROM customer_feed WHERE id IS NOT NULL) GROUP BY id
  UNION ALL SELECT 'customer_feed.city->county', city, COUNT(*)
  FROM (SELECT DISTINCT city, county FROM customer_feed WHERE city IS NOT NULL) GROUP BY city
  UNION ALL SELECT 'customer_feed.county->region', county, COUNT(*)
  FROM (SELECT DISTINCT county, region FROM customer_feed WHERE county IS NOT NULL) GROUP BY county
  UNION ALL SELECT 'customer_feed.region->country', region, COUNT(*)
  FROM (SELECT DISTINCT region, country FROM customer_feed WHERE region IS NOT NULL) GROUP BY region
  UNION ALL SELECT 'order_line_feed.order_number->order_create_date,order_status_code,billing_currency,customer_city_id', order_number, COUNT(*)
  FROM (SELECT DISTINCT order_number, order_create_date, order_status_code, billing_currency, customer_city_id FROM order_line_feed WHERE order_number IS NOT NULL) GROUP BY order_number
  UNION ALL SELECT 'product_feed.variant_code->product_code,price', variant_code, COUNT(*)
  FROM (SELECT DISTINCT variant_code, product_code, price FROM product_feed WHERE variant_code IS NOT NULL) GROUP BY variant_code
  UNION ALL SELECT 'product_feed.product_code->name', product_code, COUNT(*)
  FROM (SELECT DISTINCT product_code, name FROM product_feed WHERE product_code IS NOT NULL) GROUP BY product_code)
SELECT * FROM d WHERE n_values > 1
"""

CHECK_FOREIGN_KEYS = WITH + r""",
pi AS (SELECT DISTINCT product_code FROM clean_product),
f AS (
  SELECT 'location_county.region' AS reference, [c.region] AS key_parts, COUNT(*) AS child_rows
  FROM location_county_t c WHERE c.region IS NOT NULL
    AND c.region NOT IN (SELECT region FROM location_region_t WHERE region IS NOT NULL) GROUP BY c.region
  UNION ALL SELECT 'location_city.county', [c.county], COUNT(*) FROM location_city_t c
  WHERE c.county IS NOT NULL AND c.county NOT IN (SELECT county FROM location_county_t WHERE county IS NOT NULL) GROUP BY c.county
  UNION ALL SELECT 'customer.city', [c.city], COUNT(*) FROM customer_t c
  WHERE c.city IS NOT NULL AND c.city NOT IN (SELECT city FROM location_city_t WHERE city IS NOT NULL) GROUP BY c.city
  UNION ALL SELECT 'order_group.customer_city_id', [CAST(c.customer_city_id AS VARCHAR)], COUNT(*) FROM order_group_t c
  WHERE c.customer_city_id IS NOT NULL AND c.customer_city_id NOT IN (SELECT customer_city_id FROM customer_t WHERE customer_city_id IS NOT NULL) GROUP BY c.customer_city_id
  UNION ALL SELECT 'product_detail.product_code', [c.product_code], COUNT(*) FROM product_detail_t c
  WHERE c.product_code IS NOT NULL AND c.product_code NOT IN (SELECT product_code FROM pi) GROUP BY c.product_code
  UNION ALL SELECT 'product_group.variant_code', [c.variant_code], COUNT(*) FROM product_group_t c
  WHERE c.variant_code IS NOT NULL AND c.variant_code NOT IN (SELECT variant_code FROM product_detail_t WHERE variant_code IS NOT NULL) GROUP BY c.variant_code
  UNION ALL SELECT 'order_item.order_number', [c.order_number], COUNT(*) FROM order_item_t c
  WHERE c.order_number IS NOT NULL AND c.order_number NOT IN (SELECT order_number FROM order_group_t WHERE order_number IS NOT NULL) GROUP BY c.order_number
  UNION ALL SELECT 'order_item.product_group,variant_code', [c.product_group, c.variant_code], COUNT(*) FROM order_item_t c
  WHERE c.product_group IS NOT NULL AND c.variant_code IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM product_group_t p WHERE p.product_group = c.product_group AND p.variant_code = c.variant_code)
  GROUP BY c.product_group, c.variant_code)
SELECT * FROM f
"""

# Order entry, stated per request with correlated "lower seq" conditions.
_ENTRY = r"""
o0 AS (SELECT DISTINCT ON (seq) * FROM order_requests ORDER BY seq),
i0 AS (SELECT DISTINCT ON (seq) * FROM item_requests ORDER BY seq),
stored_orders AS (SELECT DISTINCT order_number FROM order_line_feed),
stored_items AS (SELECT DISTINCT order_item_number FROM order_line_feed),
ids AS (SELECT DISTINCT id FROM customer_feed WHERE id IS NOT NULL),
cat AS (SELECT DISTINCT variant_code, product_code, price FROM product_detail_t),
o1 AS (
  SELECT o0.*, CASE WHEN regexp_full_match(trim(customer_city_id, ' '), '[+-]?[0-9]+')
                    THEN TRY_CAST(trim(customer_city_id, ' ') AS BIGINT) END AS cid
  FROM o0),
o2 AS (
  SELECT o1.*, CASE
    WHEN (customer_city_id IS NOT NULL AND cid IS NULL) OR length(order_number) > 32 THEN 'bad_value'
    WHEN order_number IS NULL OR order_create_date IS NULL OR customer_city_id IS NULL THEN 'null_value'
    WHEN NOT COALESCE(contains(lower(order_number), 'or\') AND length(trim(order_number, ' ')) = 14
                      AND substring(trim(order_number, ' '), 12, 1) = '\', false) THEN 'invalid_number'
    WHEN cid NOT IN (SELECT id FROM ids) THEN 'unknown_customer'
    WHEN order_number IN (SELECT order_number FROM stored_orders) THEN 'duplicate_key'
  END AS r FROM o1),
orders_decided AS (
  SELECT a.seq, 'order' AS kind, a.order_number, a.order_number AS record_number,
         COALESCE(a.r, CASE WHEN EXISTS (SELECT 1 FROM o2 b WHERE b.r IS NULL
                                         AND b.order_number = a.order_number AND b.seq < a.seq)
                            THEN 'duplicate_key' ELSE 'accepted' END) AS outcome,
         a.order_create_date, a.cid, a.submitted_at
  FROM o2 a),
i2 AS (
  SELECT i0.*, CASE
    WHEN NOT EXISTS (SELECT 1 FROM cat c WHERE c.variant_code = i0.variant_code
                     AND c.product_code = i0.product_code AND c.price = i0.unit_price) THEN 'unknown_product'
    WHEN length(order_item_number) > 32 OR length(order_number) > 32 THEN 'bad_value'
    WHEN quantity IS NULL THEN 'null_value'
    WHEN NOT COALESCE(contains(lower(order_item_number), lower(trim(order_number, ' '))), false) THEN 'invalid_number'
    WHEN order_number NOT IN (SELECT order_number FROM stored_orders)
     AND NOT EXISTS (SELECT 1 FROM orders_decided d WHERE d.outcome = 'accepted'
                     AND d.order_number = i0.order_number AND d.seq < i0.seq) THEN 'unknown_order'
    WHEN product_group IS NOT NULL AND NOT EXISTS (SELECT 1 FROM product_group_t g
         WHERE g.product_group = i0.product_group AND g.variant_code = i0.variant_code) THEN 'unknown_group_variant'
    WHEN order_item_number IN (SELECT order_item_number FROM stored_items) THEN 'duplicate_key'
  END AS r FROM i0),
items_decided AS (
  SELECT a.seq, 'item' AS kind, a.order_number, a.order_item_number AS record_number,
         COALESCE(a.r, CASE WHEN EXISTS (SELECT 1 FROM i2 b WHERE b.r IS NULL
                                         AND b.order_item_number = a.order_item_number AND b.seq < a.seq)
                            THEN 'duplicate_key' ELSE 'accepted' END) AS outcome,
         a.product_group, a.variant_code, a.quantity, a.unit_price, a.submitted_at
  FROM i2 a)
"""

WITH_ENTRY = WITH + "," + _ENTRY

ORDER_ENTRY_BATCH = WITH_ENTRY + r"""
SELECT seq, kind, order_number, record_number, outcome FROM orders_decided
UNION ALL SELECT seq, kind, order_number, record_number, outcome FROM items_decided
"""

CREATE_ORDERS = WITH_ENTRY + r"""
SELECT seq, order_number, order_create_date, 0 AS order_status_code, 'GBP' AS billing_currency,
       cid AS customer_city_id, CAST(0 AS BIGINT) AS total_line_items,
       CAST(0 AS DECIMAL(19,4)) AS saved_total
FROM orders_decided WHERE outcome = 'accepted'
"""

CREATE_ORDER_ITEMS = WITH_ENTRY + r"""
SELECT seq, record_number AS order_item_number, order_number, product_group, variant_code, quantity,
       CAST(quantity * unit_price AS DECIMAL(19,4)) AS line_item_total
FROM items_decided WHERE outcome = 'accepted'
"""

REJECTED_REQUESTS = WITH_ENTRY + r"""
SELECT seq, kind, order_number, record_number, outcome AS reason FROM orders_decided WHERE outcome <> 'accepted'
UNION ALL
SELECT seq, kind, order_number, record_number, outcome FROM items_decided WHERE outcome <> 'accepted'
"""

REFRESH_ORDER_TOTALS = WITH_ENTRY + r""",
new_items AS (SELECT order_number, quantity, CAST(quantity * unit_price AS DECIMAL(19,4)) AS line_item_total
              FROM items_decided WHERE outcome = 'accepted'),
touched AS (SELECT DISTINCT order_number FROM new_items),
lines AS (SELECT order_number, quantity, line_item_total FROM order_item_t
          WHERE order_number IN (SELECT order_number FROM touched)
          UNION ALL SELECT * FROM new_items),
totals AS (SELECT order_number, CAST(SUM(quantity) AS BIGINT) AS total_line_items,
                  CAST(SUM(line_item_total) AS DECIMAL(19,4)) AS saved_total FROM lines GROUP BY ALL),
headers AS (SELECT * FROM order_headers WHERE order_number IN (SELECT order_number FROM touched)
            UNION ALL
            SELECT order_number, order_create_date, 0, 'GBP', cid FROM orders_decided
            WHERE outcome = 'accepted' AND order_number IN (SELECT order_number FROM touched))
SELECT h.*, t.total_line_items, t.saved_total FROM headers h JOIN totals t ON h.order_number = t.order_number
"""

REQUEST_OUTCOME_DAILY = WITH_ENTRY + r"""
SELECT CAST(submitted_at AS DATE) AS day, kind, outcome, COUNT(*) AS requests
FROM (SELECT kind, outcome, submitted_at FROM orders_decided
      UNION ALL SELECT kind, outcome, submitted_at FROM items_decided)
GROUP BY ALL
"""

CATALOGUE_MATCH = WITH + r"""
SELECT DISTINCT ON (seq) seq, variant_code, product_code, unit_price FROM item_requests i
WHERE EXISTS (SELECT 1 FROM product_detail_t c WHERE c.variant_code = i.variant_code
              AND c.product_code = i.product_code AND c.price = i.unit_price)
ORDER BY seq
"""

CATALOGUE_MISS = WITH + r"""
SELECT DISTINCT ON (seq) seq, variant_code, product_code, unit_price FROM item_requests i
WHERE NOT EXISTS (SELECT 1 FROM product_detail_t c WHERE c.variant_code = i.variant_code
              AND c.product_code = i.product_code AND c.price = i.unit_price)
ORDER BY seq
"""

ORDER_LOOKUP_TOTALS = WITH + r"""
SELECT r.order_number, CAST(SUM(i.quantity) AS BIGINT) AS total_line_items,
       CAST(SUM(i.line_item_total) AS DECIMAL(19,4)) AS saved_total
FROM (SELECT DISTINCT order_number FROM item_requests) r
LEFT JOIN order_item_t i ON r.order_number = i.order_number
GROUP BY r.order_number
"""

EARLY_ITEM_REQUESTS = r"""
WITH i AS (SELECT DISTINCT ON (seq) * FROM item_requests ORDER BY seq),
o AS (SELECT DISTINCT ON (seq) * FROM order_requests ORDER BY seq),
m AS (SELECT i.seq, i.order_number, i.submitted_at,
             (SELECT MIN(o.seq) FROM o WHERE o.order_number = i.order_number AND o.seq > i.seq) AS header_seq
      FROM i)
SELECT m.seq, m.order_number, m.header_seq,
       CAST(trunc((epoch_us(o.submitted_at) - epoch_us(m.submitted_at)) / 1000000.0) AS BIGINT) AS gap_seconds
FROM m JOIN o ON o.seq = m.header_seq
"""

BUILD_CUBE_SUMMARY = WITH + r""",
all_lines AS (
  SELECT order_number, order_status_code, year, quarter, month, day, product_group, product_code,
         is_unknown, quantity, line_item_total FROM line_product_facts
  UNION ALL
  SELECT l.order_number, l.order_status_code, l.year, l.quarter, l.month, l.day, NULL, NULL, NULL,
         l.quantity, l.line_item_total
  FROM line_facts l
  WHERE l.product_group IS NOT NULL AND l.variant_code IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM product_dimension p
                    WHERE p.product_group = l.product_group AND p.variant_code = l.variant_code)),
both_facts AS (
  SELECT order_status_code, year, quarter, month, day, country, region, city,
         NULL::VARCHAR AS product_group, NULL::VARCHAR AS product_code, NULL::BOOLEAN AS is_unknown,
         1 AS n, NULL::INT AS quantity, NULL::DECIMAL(19,4) AS line_item_total
  FROM order_facts
  UNION ALL
  SELECT l.order_status_code, l.year, l.quarter, l.month, l.day, p.country, p.region, p.city,
         l.product_group, l.product_code, l.is_unknown, 0, l.quantity, l.line_item_total
  FROM all_lines l
  JOIN (SELECT DISTINCT order_number, country, region, city FROM order_facts) p
    ON l.order_number = p.order_number)
SELECT order_status_code, year, quarter, month, day, country, region, city, product_group,
       product_code, is_unknown, CAST(SUM(n) AS BIGINT) AS orders,
       CAST(SUM(quantity) AS BIGINT) AS units, CAST(SUM(line_item_total) AS DECIMAL(29,4)) AS sales
FROM both_facts GROUP BY ALL
"""

# A streamed run ends equal to the batch decision over all requests read.
STREAM_ORDER_ENTRY = ORDER_ENTRY_BATCH

# Streaming the order-line export ends with the order table of the whole export.
STREAM_ORDER_LINE_LOAD = ORDER_GROUP_TABLE

STREAM_DAILY_SALES = WITH_ENTRY + r"""
SELECT CAST(submitted_at AS DATE) AS day, COUNT(*) AS lines, CAST(SUM(quantity) AS BIGINT) AS units,
       CAST(SUM(CAST(quantity * unit_price AS DECIMAL(19,4))) AS DECIMAL(29,4)) AS sales
FROM items_decided WHERE outcome = 'accepted' GROUP BY ALL
"""

UNLISTED_LINE_SALES = WITH + r"""
SELECT l.product_group, COUNT(*) AS lines, CAST(SUM(l.quantity) AS BIGINT) AS units,
       CAST(SUM(l.line_item_total) AS DOUBLE) AS sales
FROM line_facts l
WHERE l.product_group IS NOT NULL AND l.variant_code IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM product_dimension p
                  WHERE p.product_group = l.product_group AND p.variant_code = l.variant_code)
GROUP BY l.product_group
"""

QUARANTINE_ORDER_LINES = r"""
WITH l AS (SELECT *, COUNT(*) AS copies FROM order_line_feed GROUP BY ALL),
ids AS (SELECT DISTINCT id FROM customer_feed WHERE id IS NOT NULL),
pairs AS (SELECT DISTINCT product_group, variant_code FROM product_feed),
conflicts AS (
  SELECT order_number FROM (SELECT DISTINCT order_number, order_create_date, order_status_code,
                                   billing_currency, customer_city_id FROM order_line_feed)
  WHERE order_number IS NOT NULL GROUP BY order_number HAVING COUNT(*) > 1)
SELECT l.*, CASE
  WHEN quantity IS NULL OR line_item_total IS NULL THEN 'null_quantity'
  WHEN NOT COALESCE(contains(lower(order_number), 'or\') AND length(trim(order_number, ' ')) = 14
                    AND substring(trim(order_number, ' '), 12, 1) = '\', false) THEN 'bad_order_number'
  WHEN NOT COALESCE(contains(lower(order_item_number), lower(trim(order_number, ' '))), false) THEN 'bad_item_number'
  WHEN customer_city_id IS NULL OR customer_city_id NOT IN (SELECT id FROM ids) THEN 'unknown_customer'
  WHEN product_group IS NOT NULL AND variant_code IS NOT NULL AND NOT EXISTS (
       SELECT 1 FROM pairs p WHERE p.product_group = l.product_group AND p.variant_code = l.variant_code)
       THEN 'unknown_group_variant'
  WHEN order_number IN (SELECT order_number FROM conflicts) THEN 'header_conflict'
END AS reason
FROM l
"""

# All nine built tables, product_info included, for the audit statements.
WITH_ALL_TABLES = WITH + ",\nproduct_info_t AS (" + PRODUCT_INFO_TABLE + ")\n"

DIMENSION_MEMBERS = WITH + r""",
members AS (
  SELECT DISTINCT 'order_status_code' AS attribute, CAST(order_status_code AS VARCHAR) AS member
  FROM order_dimension WHERE order_status_code IS NOT NULL
  UNION ALL SELECT DISTINCT 'day', day FROM order_dimension WHERE day IS NOT NULL
  UNION ALL SELECT DISTINCT 'month', month FROM order_dimension WHERE month IS NOT NULL
  UNION ALL SELECT DISTINCT 'year', year FROM order_dimension WHERE year IS NOT NULL
  UNION ALL SELECT DISTINCT 'quarter', quarter FROM order_dimension WHERE quarter IS NOT NULL
  UNION ALL SELECT DISTINCT 'city', city FROM customer_dimension WHERE city IS NOT NULL
  UNION ALL SELECT DISTINCT 'region', region FROM customer_dimension WHERE region IS NOT NULL
  UNION ALL SELECT DISTINCT 'country', country FROM customer_dimension WHERE country IS NOT NULL
  UNION ALL SELECT DISTINCT 'product_group', product_group FROM product_dimension WHERE product_group IS NOT NULL
  UNION ALL SELECT DISTINCT 'product_code', product_code FROM product_dimension WHERE product_code IS NOT NULL),
keyed AS (
  SELECT *, CASE WHEN attribute = 'month' THEN month(strptime(member, '%B'))
                 WHEN attribute IN ('order_status_code', 'day', 'year', 'quarter') THEN TRY_CAST(member AS BIGINT)
            END AS cal FROM members)
SELECT attribute, member,
       CAST(row_number() OVER (PARTITION BY attribute ORDER BY member) AS INT) AS position,
       CAST(CASE WHEN attribute IN ('order_status_code', 'day', 'month', 'year', 'quarter')
                 THEN row_number() OVER (PARTITION BY attribute ORDER BY cal NULLS LAST, member)
                 ELSE row_number() OVER (PARTITION BY attribute ORDER BY member) END AS INT)
         AS calendar_position
FROM keyed
"""


def _column_rule_selects() -> str:
    """One SELECT per (table, column, rule), from the declared table specifications."""
    from shopcube.schemas import TABLE_SPECS
    parts = []
    for name, spec in TABLE_SPECS.items():
        for col in spec.column_names:
            if col not in spec.nullable:
                parts.append(f"SELECT '{name}' AS table_name, '{col}' AS column_name, "
                             f"'not_null' AS rule, COUNT(*) FILTER (WHERE {col} IS NULL) AS rows "
                             f"FROM {name}_t")
        for col, limit in spec.max_length:
            parts.append(f"SELECT '{name}', '{col}', 'max_length', "
                         f"COUNT(*) FILTER (WHERE length(rtrim({col})) > {limit}) FROM {name}_t")
    return "\nUNION ALL ".join(parts)


CHECK_COLUMN_RULES = WITH_ALL_TABLES + ",\nr AS (" + _column_rule_selects() + """)
SELECT * FROM r WHERE rows > 0
"""

FEATURE_LABEL_COVERAGE = "WITH pf AS (" + PRODUCT_FEATURES + "),\ntk AS (" + WITH_TOKENS + r"""
SELECT f.token, l.* EXCLUDE (token) FROM feature_tokens f JOIN labelled l ON f.token = l.token),
n AS (SELECT COUNT(*) AS n FROM pf),
c AS (
  SELECT 'composition' AS label, (SELECT COUNT(composition_feature) FROM pf) AS products,
         (SELECT COUNT(*) FROM tk WHERE composition) AS tokens
  UNION ALL SELECT 'colour', (SELECT COUNT(colour_feature) FROM pf), (SELECT COUNT(*) FROM tk WHERE colour)
  UNION ALL SELECT 'age', (SELECT COUNT(age_feature) FROM pf), (SELECT COUNT(*) FROM tk WHERE age)
  UNION ALL SELECT 'time', (SELECT COUNT(time_feature) FROM pf), (SELECT COUNT(*) FROM tk WHERE time)
  UNION ALL SELECT 'weight', (SELECT COUNT(weight_feature) FROM pf), (SELECT COUNT(*) FROM tk WHERE weight)
  UNION ALL SELECT 'length_size', (SELECT COUNT(length_size_feature) FROM pf), (SELECT COUNT(*) FROM tk WHERE length_size)
  UNION ALL SELECT 'description', (SELECT COUNT(description_feature) FROM pf), (SELECT COUNT(*) FROM tk WHERE is_description))
SELECT label, products, CASE WHEN n.n = 0 THEN 0.0 ELSE products / n.n END AS share, tokens
FROM c CROSS JOIN n
"""

CONSTRAINT_AUDIT = r"""
WITH pk AS (SELECT table_name, COUNT(*) AS findings FROM (""" + CHECK_PRIMARY_KEYS + r""") GROUP BY ALL),
cr AS (SELECT table_name, COUNT(*) AS findings FROM (""" + CHECK_COLUMN_RULES + r""") GROUP BY ALL),
fk AS (SELECT split_part(reference, '.', 1) AS table_name, COUNT(*) AS findings
       FROM (""" + CHECK_FOREIGN_KEYS + r""") GROUP BY ALL),
num AS (SELECT COUNT(*) AS findings FROM (""" + CHECK_ORDER_NUMBERS + r""") x
        WHERE x.order_number IN (SELECT order_number FROM order_line_feed)),
item AS (SELECT COUNT(*) AS findings FROM (""" + CHECK_ITEM_NUMBERS + r""")),
grid AS (
  SELECT t AS table_name, c AS check_name FROM (VALUES
    ('location_region'), ('location_county'), ('location_city'), ('customer'), ('order_group'),
    ('product_info'), ('product_detail'), ('product_group'), ('order_item')) v(t),
    (VALUES ('primary_key'), ('column_rules')) w(c)
  UNION ALL SELECT * FROM (VALUES ('location_county', 'foreign_key'), ('location_city', 'foreign_key'),
    ('customer', 'foreign_key'), ('order_group', 'foreign_key'), ('product_detail', 'foreign_key'),
    ('product_group', 'foreign_key'), ('order_item', 'foreign_key'),
    ('order_group', 'order_number'), ('order_item', 'item_number')))
SELECT g.table_name, g.check_name, CAST(COALESCE(
  CASE g.check_name WHEN 'primary_key' THEN (SELECT findings FROM pk WHERE pk.table_name = g.table_name)
                    WHEN 'column_rules' THEN (SELECT findings FROM cr WHERE cr.table_name = g.table_name)
                    WHEN 'foreign_key' THEN (SELECT findings FROM fk WHERE fk.table_name = g.table_name)
                    WHEN 'order_number' THEN (SELECT findings FROM num)
                    WHEN 'item_number' THEN (SELECT findings FROM item) END, 0) AS BIGINT) AS findings
FROM grid g
"""

CHECK_DIMENSION_KEYS = WITH_ALL_TABLES + r""",
k AS (
  SELECT 'customer' AS dimension, customer_city_id, COUNT(*) AS rows FROM customer_t GROUP BY customer_city_id),
pg AS (SELECT product_group, variant_code, COUNT(*) AS rows FROM product_group_t GROUP BY ALL),
og AS (SELECT order_number, COUNT(*) AS rows FROM order_group_t GROUP BY ALL)
SELECT 'customer' AS dimension, 'null_key' AS problem, [CAST(customer_city_id AS VARCHAR)] AS key_parts, rows
FROM k WHERE customer_city_id IS NULL
UNION ALL SELECT 'customer', 'duplicate_key', [CAST(customer_city_id AS VARCHAR)], rows
FROM k WHERE customer_city_id IS NOT NULL AND rows > 1
UNION ALL SELECT 'customer', 'missing_parent', [city], COUNT(*) FROM customer_t c
WHERE NOT EXISTS (SELECT 1 FROM location_city_t p WHERE p.city = c.city) GROUP BY city
UNION ALL SELECT 'customer', 'missing_parent', [county], COUNT(*) FROM location_city_t c
WHERE NOT EXISTS (SELECT 1 FROM location_county_t p WHERE p.county = c.county) GROUP BY county
UNION ALL SELECT 'customer', 'missing_parent', [region], COUNT(*) FROM location_county_t c
WHERE NOT EXISTS (SELECT 1 FROM location_region_t p WHERE p.region = c.region) GROUP BY region
UNION ALL SELECT 'product', 'null_key', [product_group, variant_code], rows FROM pg
WHERE product_group IS NULL OR variant_code IS NULL
UNION ALL SELECT 'product', 'duplicate_key', [product_group, variant_code], rows FROM pg
WHERE product_group IS NOT NULL AND variant_code IS NOT NULL AND rows > 1
UNION ALL SELECT 'product', 'missing_parent', [variant_code], COUNT(*) FROM product_group_t c
WHERE NOT EXISTS (SELECT 1 FROM product_detail_t p WHERE p.variant_code = c.variant_code) GROUP BY variant_code
UNION ALL SELECT 'product', 'missing_parent', [product_code], COUNT(*) FROM product_detail_t c
WHERE NOT EXISTS (SELECT 1 FROM product_info_t p WHERE p.product_code = c.product_code) GROUP BY product_code
UNION ALL SELECT 'order', 'null_key', [order_number], rows FROM og WHERE order_number IS NULL
UNION ALL SELECT 'order', 'duplicate_key', [order_number], rows FROM og WHERE order_number IS NOT NULL AND rows > 1
"""

APPROX_TOP_VARIANTS_BY_UNITS = WITH + r""",
u AS (SELECT variant_code, CAST(SUM(quantity) AS BIGINT) AS units FROM order_item_t
      WHERE variant_code IS NOT NULL AND quantity IS NOT NULL GROUP BY variant_code)
SELECT CAST(row_number() OVER (ORDER BY units DESC, variant_code) AS INT) AS rank, variant_code, units
FROM u ORDER BY rank LIMIT 20
"""

# The default ad-hoc request of cube_query: all four measures by country, quarter and
# status for 2018 and 2019.
CUBE_QUERY = WITH + r""",
o AS (SELECT country, quarter, order_status_code, COUNT(*) AS orders FROM order_facts
      GROUP BY ALL),
s AS (SELECT *, orders / SUM(orders) OVER (PARTITION BY country, quarter) AS share FROM o),
l AS (SELECT p.country, l.quarter, l.order_status_code, CAST(SUM(l.quantity) AS BIGINT) AS units,
             CAST(SUM(l.line_item_total) AS DOUBLE) AS sales
      FROM line_facts l JOIN (SELECT DISTINCT order_number, country FROM order_facts) p
        ON l.order_number = p.order_number
      GROUP BY ALL)
SELECT COALESCE(s.country, l.country) AS country, COALESCE(s.quarter, l.quarter) AS quarter,
       COALESCE(s.order_status_code, l.order_status_code) AS order_status_code,
       s.orders, l.units, l.sales, s.share
FROM s FULL JOIN l ON s.country IS NOT DISTINCT FROM l.country
  AND s.quarter IS NOT DISTINCT FROM l.quarter
  AND s.order_status_code IS NOT DISTINCT FROM l.order_status_code
"""

# The stored tables after applying all requests: headers and lines extended by the
# accepted requests, then the summary rebuilt over them.
_EXTENDED_ORDER_TABLES = r"""
order_headers AS (
  SELECT DISTINCT order_number, order_create_date, order_status_code, billing_currency,
         customer_city_id FROM order_line_feed
  UNION ALL
  SELECT order_number, order_create_date, 0, 'GBP', cid FROM orders_decided WHERE outcome = 'accepted'),
order_item_t AS (
  SELECT DISTINCT order_item_number, order_number, product_group, variant_code, quantity,
         line_item_total FROM order_line_feed
  UNION ALL
  SELECT record_number, order_number, product_group, variant_code, quantity,
         CAST(quantity * unit_price AS DECIMAL(19,4)) FROM items_decided WHERE outcome = 'accepted')
"""

INCREMENTAL_CUBE_REFRESH = ("WITH " + ",\n".join(
    part.strip() for part in (_BASE_TABLES, _ENTRY, _EXTENDED_ORDER_TABLES, _MODEL))
    + "\n" + BUILD_CUBE_SUMMARY[len(WITH):])

MIGRATE_FLAT_TO_3NF = r"""
WITH guard AS (""" + FEATURE_ROW_COUNT_GUARD + r"""),
audit AS (SELECT table_name, SUM(findings) AS violations FROM (""" + CONSTRAINT_AUDIT + r""")
          GROUP BY table_name),
counts AS (
  SELECT 'location_region' AS table_name, (SELECT COUNT(*) FROM (""" + LOCATION_REGION_TABLE + r""")) AS row_count
  UNION ALL SELECT 'location_county', (SELECT COUNT(*) FROM (""" + LOCATION_COUNTY_TABLE + r"""))
  UNION ALL SELECT 'location_city', (SELECT COUNT(*) FROM (""" + LOCATION_CITY_TABLE + r"""))
  UNION ALL SELECT 'customer', (SELECT COUNT(*) FROM (""" + CUSTOMER_TABLE + r"""))
  UNION ALL SELECT 'order_group', (SELECT COUNT(*) FROM (""" + ORDER_GROUP_TABLE + r"""))
  UNION ALL SELECT 'product_info', (SELECT COUNT(*) FROM (""" + PRODUCT_INFO_TABLE + r"""))
  UNION ALL SELECT 'product_detail', (SELECT COUNT(*) FROM (""" + PRODUCT_DETAIL_TABLE + r"""))
  UNION ALL SELECT 'product_group', (SELECT COUNT(*) FROM (""" + PRODUCT_GROUP_TABLE + r"""))
  UNION ALL SELECT 'order_item', (SELECT COUNT(*) FROM (""" + ORDER_ITEM_TABLE + r""")))
SELECT c.table_name, c.row_count, CAST(a.violations AS BIGINT) AS violations,
       (SELECT passed FROM guard) AND (SELECT SUM(violations) FROM audit) = 0 AS published
FROM counts c JOIN audit a ON c.table_name = a.table_name
"""
