"""Schemas of all input and stored tables. Timestamps are timezone-naive and represent UTC."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

MONEY = "decimal(12,2)"
MONEY_SUM = "decimal(22,2)"
TIME = "timestamp_ntz"

# Maximum lengths of stored strings, in code points.
TEXT_LIMITS = {"slug": 200, "title": 500, "category": 50, "store_name": 200}


@dataclass(frozen=True, eq=False)
class Table:
    """A table's name and schema.

    ``period`` is a date-valued SQL expression. The warehouse partitions the table by it, so that
    jobs can read and rewrite only recent data. Files have a Bloom filter on ``lookup_key``, so
    that point lookups skip most of them. ``key`` lists the columns that identify a row for
    upserts and deletes.
    """

    name: str
    columns: Mapping[str, str]
    period: str | None = None
    lookup_key: str | None = None
    key: tuple[str, ...] = ()

    @property
    def ddl(self) -> str:
        """The schema as a DDL string for Spark readers."""
        return ", ".join(f"{name} {dtype}" for name, dtype in self.columns.items())

    def conform(self, df: DataFrame) -> DataFrame:
        """Select the declared columns in schema order and cast them to their declared types."""
        casts = (
            f"CAST({name} AS {dtype}) AS {name}" for name, dtype in self.columns.items()
        )
        return df.selectExpr(*casts)

    def empty(self, spark: SparkSession) -> DataFrame:
        """Return an empty table, built so that the optimizer can eliminate joins with it."""
        nulls = (
            f"CAST(NULL AS {dtype}) AS {name}" for name, dtype in self.columns.items()
        )
        return spark.range(0).selectExpr(*nulls).limit(0)


MARKET_STATS = dict(avg_price=MONEY, min_price=MONEY, max_price=MONEY, num_stores="int")
_FETCH = dict(fetched_at=TIME, http_status="int", html="string")

# Input tables from the crawler, the configuration and the front end.

CATEGORY_SEARCHES = Table(
    "category_searches",
    dict(search_id="bigint", category="string", search_text="string"),
)
LISTING_PAGES = Table(
    "listing_pages",
    dict(
        capture_id="bigint", round_ts=TIME, search_id="bigint", page_no="int", **_FETCH
    ),
)
PRODUCT_PAGES = Table(
    "product_pages",
    dict(
        capture_id="bigint", round_ts=TIME, search_id="bigint", url="string", **_FETCH
    ),
)
ALERT_CHANNELS = Table(
    "alert_channels",
    dict(
        channel="string",
        list_order="int",
        webhook="string",
        role_id="string",
        categories="string",
    ),
)
API_REQUESTS = Table(
    "api_requests",
    dict(
        request_id="bigint",
        route="string",
        slug="string",
        category="string",
        limit_arg="string",
        offset_arg="string",
        days_arg="string",
        requested_at=TIME,
    ),
)

# The three core tables.

PRODUCTS = Table(
    "products",
    dict(
        id="bigint",
        slug="string",
        title="string",
        category="string",
        permalink="string",
        thumbnail="string",
        created_at=TIME,
        updated_at=TIME,
    ),
    lookup_key="slug",
    key=("slug", "id"),
)
PRICE_HISTORY = Table(
    "price_history",
    dict(
        id="bigint",
        product_id="bigint",
        store_name="string",
        price=MONEY,
        **MARKET_STATS,
        collected_at=TIME,
    ),
    period="date(collected_at)",
    lookup_key="product_id",
)
ANOMALIES = Table(
    "anomalies",
    dict(
        id="bigint",
        product_id="bigint",
        title="string",
        store_name="string",
        price=MONEY,
        avg_price=MONEY,
        discount_pct="double",
        notified="boolean",
        detected_at=TIME,
    ),
)
CORE_TABLES = (PRODUCTS, PRICE_HISTORY, ANOMALIES)

# Auxiliary outputs of the load and collection jobs.

REFUSED_ROWS = Table(
    "refused_rows",
    dict(table_name="string", id="bigint", reason="string", row_json="string"),
)
JUDGED_CAPTURES = Table(
    "judged_captures",
    dict(capture_id="bigint", round_ts=TIME, verdict="string"),
    period="date(round_ts)",
)
QUARANTINE = Table(
    "quarantine",
    dict(**PRODUCT_PAGES.columns, verdict="string"),
    period="date(round_ts)",
)
# Offers recovered by replaying quarantined pages.
RECOVERED_OFFERS = Table("recovered_offers", dict(capture_id="bigint", id="bigint"))
# Each product's latest offer with a market average, so that queries need not scan the history.
MARKET_PRICES = Table(
    "market_prices", PRICE_HISTORY.columns, lookup_key="product_id", key=("product_id",)
)

# The analysis dataset, partitioned by category_key.
HISTORY_EXPORT = Table(
    "history_export",
    dict(
        history_id="bigint",
        product_id="bigint",
        title="string",
        slug="string",
        category="string",
        store_name="string",
        price=MONEY,
        **MARKET_STATS,
        collected_at=TIME,
        category_key="string",
    ),
)

# Models.

SCALERS = Table(
    "scalers",
    dict(
        category="string",
        feature="string",
        row_count="bigint",
        mean="double",
        scale="double",
        store_divisor="int",
    ),
)
FOREST_NODES = Table(
    "forest_nodes",
    dict(
        category="string",
        tree_no="int",
        node_path="string",
        sample_rows="int",
        feature="string",
        threshold="double",
    ),
)
SCORE_THRESHOLDS = Table(
    "score_thresholds", dict(category="string", threshold="double")
)
CATEGORY_REPORT = Table(
    "category_report",
    dict(
        category="string",
        row_count="bigint",
        cheap_rows="bigint",
        modelled="boolean",
        threshold="double",
        flagged="bigint",
        selected="bigint",
    ),
)
SAVED_MODELS = Table(
    "saved_models",
    dict(
        slug="string",
        first_day="date",
        last_day="date",
        y_scale="double",
        intercept="double",
        slope="double",
        slope_changes="array<struct<start_t: double, delta: double>>",
        weekly="array<double>",
        noise="double",
    ),
    lookup_key="slug",
)
FAILED_FITS = Table("failed_fits", dict(slug="string", error="string"))
FORECASTS = Table(
    "forecasts",
    dict(
        slug="string",
        step="int",
        ds="date",
        yhat="double",
        yhat_lower="double",
        yhat_upper="double",
    ),
)
DAILY_SERIES = Table(
    "daily_series",
    dict(
        slug="string",
        ds="date",
        price_sum="decimal(32,2)",
        offer_rows="bigint",
        first_version="bigint",
        last_version="bigint",
    ),
    period="trunc(ds, 'week')",
)

# Outgoing messages for a downstream sender. Webhook URLs are secrets and are never stored.

OUTBOX = Table(
    "outbox",
    dict(
        cycle="string",
        channel="string",
        batch_no="bigint",
        alert_count="int",
        product_ids="array<bigint>",
        mention="string",
        payload="string",
    ),
)
SENT_ALERTS = Table(
    "sent_alerts",
    dict(
        cycle="string",
        category="string",
        channel="string",
        product_id="bigint",
        kind="string",
        batch_no="bigint",
        slot="int",
        anomaly_id="bigint",
        price=MONEY,
        avg_price=MONEY,
        color="int",
        role_id="string",
    ),
)

# Tables maintained by the streaming jobs.

_PAGE_ORDER = f"round_ts: {TIME}, search_id: bigint, capture_id: bigint"

COLLECTED_OFFERS = Table(
    "collected_offers",
    dict(
        capture_id="bigint",
        slug="string",
        category="string",
        store_name="string",
        price=MONEY,
        **MARKET_STATS,
        collected_at=TIME,
    ),
    period="date(collected_at)",
)
SEEN_LISTINGS = Table(
    "seen_listings",
    dict(
        capture_id="bigint",
        round_ts=TIME,
        search_id="bigint",
        page_no="int",
        hrefs="array<string>",
    ),
    period="date(round_ts)",
)
# Quarantined pages that a late-arriving listing can still release, in raw and parsed form.
UNLISTED_PAGES = Table("unlisted_pages", QUARANTINE.columns, QUARANTINE.period)
UNLISTED_CAPTURES = Table(
    "unlisted_captures",
    dict(
        capture_id="bigint",
        round_ts=TIME,
        search_id="bigint",
        url="string",
        fetched="boolean",
        slug="string",
        title="string",
        thumbnail="string",
        offers=f"array<struct<store_name: string, price: {MONEY}>>",
        overflows="boolean",
        **MARKET_STATS,
    ),
    period=QUARANTINE.period,
)
SIGHTINGS = Table(
    "sightings",
    dict(
        slug="string",
        new_id="bigint",
        first_page=f"struct<{_PAGE_ORDER}, category: string, url: string, thumbnail: string>",
        last_page=f"struct<{_PAGE_ORDER}, title: string>",
    ),
    key=("slug",),
)
SCORED_OFFERS = Table(
    "scored_offers",
    dict(
        capture_id="bigint",
        store_name="string",
        price=MONEY,
        slug="string",
        category="string",
        discount_pct="double",
        has_model="boolean",
        anomaly_score="double",
        label="int",
        is_anomaly="boolean",
        collected_at=TIME,
    ),
    period="date(collected_at)",
)
OFFERS_24H = Table(
    "offers_24h",
    dict(
        window_end=TIME, category="string", offer_rows="bigint", last_collected_at=TIME
    ),
    period="trunc(date(window_end), 'month')",
)
LATEST_STORE_OFFERS = Table(
    "latest_store_offers",
    dict(
        product_id="bigint",
        store_name="string",
        history_id="bigint",
        price=MONEY,
        avg_price=MONEY,
        collected_at=TIME,
        diff_pct="decimal(18,1)",
    ),
    key=("product_id", "store_name"),
)
DEAL_BOARD = Table(
    "deal_board",
    dict(
        product_id="bigint",
        category="string",
        history_id="bigint",
        store_name="string",
        price=MONEY,
        avg_price=MONEY,
        collected_at=TIME,
    ),
    key=("product_id",),
)
ANOMALY_OUTBOX = Table(
    "anomaly_outbox",
    dict(
        anomaly_id="bigint",
        channel="string",
        product_id="bigint",
        store_name="string",
        price=MONEY,
        discount_pct="double",
        color="int",
    ),
)


class IntakeTables(NamedTuple):
    """Tables for a page stream's listings, pages pending a listing, and validation results."""

    listings: Table = SEEN_LISTINGS
    waiting_captures: Table = UNLISTED_CAPTURES
    waiting_pages: Table = UNLISTED_PAGES
    judged: Table = JUDGED_CAPTURES
    quarantine: Table = QUARANTINE


def _intake_tables_for(job: str) -> IntakeTables:
    return IntakeTables(
        *(replace(table, name=f"{job}_{table.name}") for table in IntakeTables())
    )


# The history stream and the batch collector share validation results to avoid duplicate processing.
HISTORY_INTAKE = _intake_tables_for("history")._replace(
    judged=JUDGED_CAPTURES, quarantine=QUARANTINE
)
OFFERS_INTAKE = IntakeTables(judged=_intake_tables_for("offers").judged)
CATALOG_INTAKE = _intake_tables_for("catalog")
SCORES_INTAKE = _intake_tables_for("scores")
INTAKE_TABLES = (
    *dict.fromkeys(HISTORY_INTAKE + OFFERS_INTAKE + CATALOG_INTAKE + SCORES_INTAKE),
)

# Tables that gain a directory of upserted or appended rows with every run or batch.
KEYED_TABLES = (PRODUCTS, SIGHTINGS, MARKET_PRICES, LATEST_STORE_OFFERS, DEAL_BOARD)
APPENDED_TABLES = (
    PRICE_HISTORY,
    RECOVERED_OFFERS,
    OUTBOX,
    SENT_ALERTS,
    COLLECTED_OFFERS,
    SCORED_OFFERS,
    ANOMALY_OUTBOX,
    *INTAKE_TABLES,
)
