"""Build responses to queued report requests from the stored tables, for a front end to consume."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame

from offerlens.operators import market, outlook, overview, requests
from offerlens.plans.concurrency import side_by_side
from offerlens.sources.folder import TableSource
from offerlens.sources.schemas import CORE_TABLES, SAVED_MODELS


def answer_requests(
    requests_df: DataFrame, source: TableSource, now: datetime | None = None
) -> dict[str, DataFrame]:
    """Return response rows keyed by route name, plus each request's status under ``status``."""
    products, history, anomalies = map(source.read, CORE_TABLES)
    models = source.read(SAVED_MODELS)
    curves = outlook.curves_as_of(models, market.resolve_as_of_time(now, history))
    return {
        "status": requests.statuses(requests_df, products, history, models),
        "products": requests.product_lists(requests_df, products),
        "product": requests.product_details(requests_df, products),
        "prices": requests.cheapest_offers(requests_df, history, products),
        "compare": requests.comparisons(requests_df, history, products),
        "predict": requests.predictions(requests_df, history, products, curves),
        "anomalies": requests.anomaly_lists(requests_df, anomalies, products),
        "stats": requests.stats_answers(
            requests_df, overview.system_stats(products, history, anomalies)
        ),
    }


def write_answers(
    requests_df: DataFrame,
    source: TableSource,
    output_dir: str,
    now: datetime | None = None,
) -> None:
    """Write each result of :func:`answer_requests` to ``<output_dir>/<name>.parquet``.

    The output paths must not already exist.
    """
    write_tasks = (
        partial(df.write.parquet, f"{output_dir}/{name}.parquet")
        for name, df in answer_requests(requests_df, source, now).items()
    )
    side_by_side(requests_df.sparkSession, *write_tasks)
