"""Category-customer graph analyses over the store exports (``purchase_records``).

Edges are ``(category, customer_id)`` per row with both ends non-empty; the support threshold keeps
categories with at least 50 edges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopgraph.defaults import BIN_WIDTH, EXAMPLE_CATEGORY, EXTRACT_SIZE, THRESHOLD_CANDIDATES, TOP_MEMBERS
from shopgraph.functions import non_blank
from shopgraph.operators import approx, clusters, edges, ranking, stats
from shopgraph.operators.edges import DEFAULT_THRESHOLD
from shopgraph.sources.tables import purchase_records


def _edges(spark: SparkSession, base_dir: str) -> DataFrame:
    return edges.edge_list(purchase_records(spark, base_dir))


def edge_list(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every category-to-customer edge, repeats kept."""
    return _edges(spark, base_dir)


def entity_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Edges per category over all edges, by category."""
    return edges.entity_counts(_edges(spark, base_dir)).orderBy("entity")


def entities_kept(spark: SparkSession, base_dir: str) -> DataFrame:
    """Categories meeting the support threshold."""
    return edges.entities_kept(edges.entity_counts(_edges(spark, base_dir)), DEFAULT_THRESHOLD)


def edges_thresholded(spark: SparkSession, base_dir: str) -> DataFrame:
    """Edges of categories meeting the support threshold."""
    return edges.threshold_edges(_edges(spark, base_dir), DEFAULT_THRESHOLD)


def cluster_edges(spark: SparkSession, base_dir: str, entity: str = EXAMPLE_CATEGORY) -> DataFrame:
    """Edges of one named category."""
    return edges.cluster_edges(_edges(spark, base_dir), entity)


def member_degrees(spark: SparkSession, base_dir: str) -> DataFrame:
    """Edge count of every customer."""
    return edges.member_degrees(_edges(spark, base_dir))


def distinct_customers_per_category(spark: SparkSession, base_dir: str) -> DataFrame:
    """Edges and distinct customers per category."""
    return edges.distinct_customers_per_entity(_edges(spark, base_dir))


def category_cooccurrence(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers shared by each pair of categories."""
    return edges.cooccurrence(_edges(spark, base_dir))


def cluster_sizes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Kept clusters smallest first."""
    counts = edges.entity_counts(_edges(spark, base_dir))
    return clusters.cluster_sizes(counts, DEFAULT_THRESHOLD).orderBy("n", "entity")


def cluster_size_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number of kept clusters, smallest and largest size."""
    counts = edges.entity_counts(_edges(spark, base_dir))
    return clusters.size_summary(clusters.cluster_sizes(counts, DEFAULT_THRESHOLD))


def largest_cluster(spark: SparkSession, base_dir: str) -> DataFrame:
    """The category with the most edges."""
    return clusters.largest_cluster(edges.entity_counts(_edges(spark, base_dir)))


def size_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """Kept clusters per 5,000-wide size bin."""
    counts = edges.entity_counts(_edges(spark, base_dir))
    return clusters.size_histogram(clusters.cluster_sizes(counts, DEFAULT_THRESHOLD), BIN_WIDTH)


def bar_series(spark: SparkSession, base_dir: str) -> DataFrame:
    """One bar per kept category, ascending size."""
    counts = edges.entity_counts(_edges(spark, base_dir))
    return clusters.bar_series(clusters.cluster_sizes(counts, DEFAULT_THRESHOLD))


def threshold_sweep(spark: SparkSession, base_dir: str) -> DataFrame:
    """Categories and edges kept at each candidate threshold."""
    return clusters.threshold_sweep(edges.entity_counts(_edges(spark, base_dir)), THRESHOLD_CANDIDATES)


def top30_overall(spark: SparkSession, base_dir: str) -> DataFrame:
    """Thirty customers with the most edges."""
    return ranking.top_members(_edges(spark, base_dir), TOP_MEMBERS)


def top30_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Thirty customers with the most edges in kept clusters."""
    return ranking.top_members(edges.threshold_edges(_edges(spark, base_dir), DEFAULT_THRESHOLD), TOP_MEMBERS)


def diff_top30(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers in exactly one of the two top-30 lists."""
    all_edges = _edges(spark, base_dir)
    overall = ranking.top_members(all_edges, TOP_MEMBERS)
    kept = ranking.top_members(edges.threshold_edges(all_edges, DEFAULT_THRESHOLD), TOP_MEMBERS)
    return ranking.symmetric_diff(kept, overall, "member", ("clusters", "overall"))


def viz_edges(spark: SparkSession, base_dir: str) -> DataFrame:
    """First 500 edges, by customer text, of the largest category."""
    return clusters.viz_edges(_edges(spark, base_dir), DEFAULT_THRESHOLD, EXTRACT_SIZE)


def hub_spoke_layout(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hub-and-spoke picture coordinates of the largest category's extract."""
    return clusters.hub_spoke_layout(clusters.viz_edges(_edges(spark, base_dir), DEFAULT_THRESHOLD, EXTRACT_SIZE))


def edge_outcomes(spark: SparkSession, base_dir: str) -> DataFrame:
    """(kept category, amount) multiset of customer-joined pairs, with multiplicities."""
    return stats.edge_outcomes(purchase_records(spark, base_dir), DEFAULT_THRESHOLD)


def cluster_outcomes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Spend statistics per kept category over customer-joined pairs."""
    return stats.cluster_outcomes(purchase_records(spark, base_dir), DEFAULT_THRESHOLD)


def cluster_outcomes_by_region(spark: SparkSession, base_dir: str) -> DataFrame:
    """The same per region of the row that gives the amount."""
    return stats.cluster_outcomes_by(purchase_records(spark, base_dir), "region", DEFAULT_THRESHOLD)


def approx_distinct_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate distinct customers per category."""
    return approx.approx_distinct_members(_edges(spark, base_dir))


def approx_top30_overall(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate thirty most frequent customers."""
    return approx.approx_top_members(_edges(spark, base_dir), TOP_MEMBERS)


def approx_cluster_median(spark: SparkSession, base_dir: str) -> DataFrame:
    """A median amount per kept category drawn from the pairs."""
    return approx.approx_cluster_median(purchase_records(spark, base_dir), DEFAULT_THRESHOLD)


def daily_category_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Edges per category per UTC day of receipt."""
    rows = purchase_records(spark, base_dir)
    return daily_counts(rows)


def daily_counts(rows: DataFrame) -> DataFrame:
    """Edges per ``(UTC day of received_at, entity)``; works on a batch or a streaming DataFrame.

    Late files count on the day they were received, so no row is ever dropped for lateness. The day
    is taken from the instant itself (microseconds since the epoch), so it is the UTC day whatever
    the session time zone.
    """
    utc_day = F.date_from_unix_date(F.floor(F.unix_micros("received_at") / F.lit(86_400_000_000)).cast("int"))
    return (
        rows.where(non_blank("category") & non_blank("customer_id"))
        .groupBy(utc_day.alias("day"), F.col("category").alias("entity"))
        .agg(F.count("*").alias("n"))
    )


# Reference SQL (DuckDB dialect) stating what the analyses above return, over views named after the
# tables. Tests run these brute-force statements - pairs really joined, medians taken directly - and
# compare their rows with the Spark results.
EDGES_CTE = (
    "edges AS (SELECT category AS entity, customer_id AS member FROM purchase_records "
    "WHERE category <> '' AND customer_id <> '')"
)
AMOUNT_SQL = "CASE WHEN regexp_full_match(amount, '-?[0-9]+(\\.[0-9]{1,2})?') THEN TRY_CAST(amount AS DECIMAL(18,2)) END"
COUNTS_CTE = f"{EDGES_CTE}, counts AS (SELECT entity, count(*) AS n FROM edges GROUP BY entity)"
KEPT_CTE = f"{COUNTS_CTE}, kept AS (SELECT entity FROM counts WHERE n >= 50)"

EDGE_LIST_SQL = f"WITH {EDGES_CTE} SELECT entity, member FROM edges"
ENTITY_COUNTS_SQL = f"WITH {COUNTS_CTE} SELECT entity, n FROM counts ORDER BY entity"
ENTITIES_KEPT_SQL = f"WITH {KEPT_CTE} SELECT entity FROM kept"
EDGES_THRESHOLDED_SQL = f"WITH {KEPT_CTE} SELECT entity, member FROM edges WHERE entity IN (SELECT entity FROM kept)"
CLUSTER_EDGES_SQL = f"WITH {EDGES_CTE} SELECT entity, member FROM edges WHERE entity = 'Home Goods'"
MEMBER_DEGREES_SQL = f"WITH {EDGES_CTE} SELECT member, count(*) AS n FROM edges GROUP BY member"
DISTINCT_CUSTOMERS_PER_CATEGORY_SQL = (
    f"WITH {EDGES_CTE} SELECT entity, count(*) AS n_edges, count(DISTINCT member) AS n_customers "
    "FROM edges GROUP BY entity"
)
CATEGORY_COOCCURRENCE_SQL = (
    f"WITH {EDGES_CTE}, links AS (SELECT DISTINCT entity, member FROM edges) "
    "SELECT a.entity AS entity_a, b.entity AS entity_b, count(*) AS n_customers "
    "FROM links a JOIN links b ON a.member = b.member AND a.entity < b.entity GROUP BY 1, 2"
)
CLUSTER_SIZES_SQL = f"WITH {COUNTS_CTE} SELECT entity, n FROM counts WHERE n >= 50 ORDER BY n, entity"
CLUSTER_SIZE_SUMMARY_SQL = (
    f"WITH {COUNTS_CTE} SELECT count(*) AS n_clusters, min(n) AS min_size, max(n) AS max_size "
    "FROM counts WHERE n >= 50"
)
LARGEST_CLUSTER_SQL = f"WITH {COUNTS_CTE} SELECT entity, n FROM counts ORDER BY n DESC, entity DESC LIMIT 1"
SIZE_HISTOGRAM_SQL = (
    f"WITH {COUNTS_CTE} SELECT CAST(floor(n / 5000) * 5000 + 2500.0 AS DOUBLE) AS bin_center, count(*) AS n "
    "FROM counts WHERE n >= 50 GROUP BY 1"
)
BAR_SERIES_SQL = (
    f"WITH {COUNTS_CTE} SELECT CAST(row_number() OVER (ORDER BY n, entity) - 1 AS INTEGER) AS position, entity, n "
    "FROM counts WHERE n >= 50"
)
THRESHOLD_SWEEP_SQL = (
    f"WITH {COUNTS_CTE}, t(threshold) AS (VALUES (0), (50), (1000), (100000), (1000000)) "
    "SELECT CAST(t.threshold AS BIGINT) AS threshold, count(c.n) AS n_kept, CAST(coalesce(sum(c.n), 0) AS BIGINT) AS edges_kept "
    "FROM t LEFT JOIN counts c ON c.n >= t.threshold GROUP BY t.threshold"
)
_TOP30 = (
    "SELECT CAST(row_number() OVER (ORDER BY n DESC, member DESC) AS INTEGER) AS rank, member, n FROM "
    "(SELECT member, count(*) AS n FROM {source} GROUP BY member) ORDER BY n DESC, member DESC LIMIT 30"
)
TOP30_OVERALL_SQL = f"WITH {EDGES_CTE} " + _TOP30.format(source="edges")
TOP30_CLUSTERS_SQL = (
    f"WITH {KEPT_CTE}, kept_edges AS (SELECT * FROM edges WHERE entity IN (SELECT entity FROM kept)) "
    + _TOP30.format(source="kept_edges")
)
DIFF_TOP30_SQL = (
    f"WITH {KEPT_CTE}, kept_edges AS (SELECT * FROM edges WHERE entity IN (SELECT entity FROM kept)), "
    f"o AS ({_TOP30.format(source='edges')}), c AS ({_TOP30.format(source='kept_edges')}) "
    "SELECT member, 'clusters' AS side FROM c WHERE member NOT IN (SELECT member FROM o) "
    "UNION ALL SELECT member, 'overall' AS side FROM o WHERE member NOT IN (SELECT member FROM c)"
)
_VIZ = (
    f"WITH {COUNTS_CTE}, top AS (SELECT entity FROM counts WHERE n >= 50 ORDER BY n DESC, entity DESC LIMIT 1), "
    "viz AS (SELECT CAST(row_number() OVER (ORDER BY member) AS INTEGER) AS position, entity, member "
    "FROM edges WHERE entity IN (SELECT entity FROM top) ORDER BY member LIMIT 500)"
)
VIZ_EDGES_SQL = f"{_VIZ} SELECT position, entity, member FROM viz"
HUB_SPOKE_LAYOUT_SQL = (
    f"{_VIZ} SELECT 0 AS position, entity, entity AS node, 'hub' AS kind, 0.0::DOUBLE AS x, 0.0::DOUBLE AS y "
    "FROM (SELECT DISTINCT entity FROM viz) UNION ALL "
    "SELECT position, entity, member, 'spoke', round(cos(2 * pi() * (position - 1) / k), 6) + 0.0, "
    "round(sin(2 * pi() * (position - 1) / k), 6) + 0.0 FROM viz, (SELECT count(*) AS k FROM viz)"
)
_PAIRS = (
    f"WITH {KEPT_CTE}, pairs AS (SELECT e.entity, {AMOUNT_SQL.replace('amount', 'r.amount')} AS amount "
    "FROM edges e JOIN purchase_records r ON r.customer_id = e.member WHERE e.entity IN (SELECT entity FROM kept))"
)
EDGE_OUTCOMES_SQL = f"{_PAIRS} SELECT entity, amount, count(*) AS n_pairs FROM pairs GROUP BY entity, amount"
CLUSTER_OUTCOMES_SQL = (
    f"{_PAIRS} SELECT entity, count(*) AS n, avg(amount::DOUBLE) AS mean, median(amount::DOUBLE) AS median, "
    "min(amount)::DOUBLE AS min, max(amount)::DOUBLE AS max FROM pairs WHERE amount IS NOT NULL GROUP BY entity"
)
CLUSTER_OUTCOMES_BY_REGION_SQL = (
    f"{_PAIRS.replace('SELECT e.entity,', 'SELECT e.entity, r.region,')} "
    "SELECT entity, region, count(*) AS n, avg(amount::DOUBLE) AS mean, median(amount::DOUBLE) AS median, "
    "min(amount)::DOUBLE AS min, max(amount)::DOUBLE AS max FROM pairs WHERE amount IS NOT NULL GROUP BY entity, region"
)
DAILY_CATEGORY_COUNTS_SQL = (
    "SELECT CAST(received_at AT TIME ZONE 'UTC' AS DATE) AS day, category AS entity, count(*) AS n "
    "FROM purchase_records WHERE category <> '' AND customer_id <> '' GROUP BY 1, 2"
)
