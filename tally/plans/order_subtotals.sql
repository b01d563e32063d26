-- Orders, revenue and different parts per customer, nation, region and in total; parts are exact here.
WITH placed AS (
    SELECT o_orderkey, o_custkey AS custkey, n_name AS nation, r_name AS region,
        CASE WHEN isnan(o_totalprice) THEN 0 ELSE coalesce(o_totalprice, 0) END AS price
    FROM orders
    LEFT JOIN customer ON o_custkey = c_custkey
    LEFT JOIN nation ON c_nationkey = n_nationkey
    LEFT JOIN region ON n_regionkey = r_regionkey
),
levels AS (
    SELECT 'customer' AS level, * FROM placed
    UNION ALL SELECT 'nation', * REPLACE (NULL AS custkey) FROM placed
    UNION ALL SELECT 'region', * REPLACE (NULL AS custkey, NULL AS nation) FROM placed
    UNION ALL SELECT 'total', * REPLACE (NULL AS custkey, NULL AS nation, NULL AS region) FROM placed
),
sums AS (
    SELECT level, region, nation, custkey, count(*) AS orders, sum(price) AS revenue FROM levels GROUP BY ALL
),
parts AS (
    SELECT level, region, nation, custkey, count(DISTINCT l_partkey) AS parts
    FROM levels LEFT JOIN lineitem ON l_orderkey = o_orderkey
    GROUP BY ALL
)
SELECT s.*, p.parts
FROM sums s JOIN parts p ON s.level = p.level AND s.region IS NOT DISTINCT FROM p.region
    AND s.nation IS NOT DISTINCT FROM p.nation AND s.custkey IS NOT DISTINCT FROM p.custkey
