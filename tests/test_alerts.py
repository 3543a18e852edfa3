"""Test alert and summary payloads, and that no message is sent twice."""

import json
from collections import defaultdict
from datetime import timedelta

import pytest

from offerlens.plans import alerts
from offerlens.queries import alerts as alert_queries
from offerlens.queries import alerts_sql
from offerlens.sources import schemas
from offerlens.sources.schemas import (
    ALERT_CHANNELS,
    ANOMALIES,
    OUTBOX,
    PRICE_HISTORY,
    PRODUCTS,
)
from tests.tables import (
    NOON,
    SimulatedCrash,
    anomaly,
    assert_same_rows,
    channel,
    collect_dicts,
    query_duckdb,
    make_dataframe,
    offer,
    product,
    crash_on_commit,
    stored,
)


def test_payloads_contain_expected_alert_cards(spark, data_dir):
    labels_by_kind = {
        "anomaly": ["Preço", "Média mercado", "Desconto", "Nível"],
        "offer": ["Menor preço", "Média mercado", "Diferença", "Lojas"],
    }
    cards = {
        (card["channel"], card["product_id"]): card
        for sql in (alerts_sql.ANOMALY_ALERT_CARDS, alerts_sql.BEST_OFFER_ALERT_CARDS)
        for card in query_duckdb(data_dir, sql)
    }

    def build_embed(alert):
        card = cards[alert["channel"], alert["product_id"]]
        texts = [value for name, value in card.items() if name.endswith("_text")]
        labeled_texts = zip(labels_by_kind[alert["kind"]], texts)
        fields = [
            dict(name=name, value=value, inline=True) for name, value in labeled_texts
        ]
        if card["insight"]:
            fields.append(dict(name="Previsão", value=card["insight"], inline=False))
        header = dict(title=card["headline"], url=card["url"], color=card["color"])
        return header | dict(thumbnail=dict(url=card["thumbnail"]), fields=fields)

    batches = defaultdict(list)
    for alert in query_duckdb(data_dir, alerts_sql.ALERT_CYCLE + " ORDER BY slot"):
        batches[alert["channel"], alert["batch_no"]].append(alert)
    for message in alert_queries.alert_payloads(spark, data_dir).collect():
        batch = batches.pop((message.channel, message.batch_no))
        mention = batch[0]["role_id"] and f"<@&{batch[0]['role_id']}>"
        assert message[2:5] == (
            len(batch),
            [alert["product_id"] for alert in batch],
            mention,
        )
        expected = dict(username="OfferLens", embeds=list(map(build_embed, batch)))
        assert json.loads(message.payload) == expected | (
            dict(content=mention) if mention else {}
        )
    assert not batches


def test_alert_cycles_drain_queue_without_duplicates(warehouse, tmp_path):
    rows = {PRODUCTS: [product(1), product(2, "sem canal")]}
    rows[ANOMALIES] = [anomaly(1, 1, -20.0), anomaly(2, 1, -40.0), anomaly(3, 2, -50.0)]
    rows[ALERT_CHANNELS] = [channel("geral", 1, "telas")]
    channels_df = stored(warehouse, tmp_path / "in", rows).read(ALERT_CHANNELS)
    for after_commit in (False, True):
        with pytest.raises(SimulatedCrash):
            alerts.run_alerts(
                crash_on_commit(warehouse, OUTBOX, after_commit), channels_df, "a"
            )
    alerts.run_alerts(warehouse, channels_df, "a")
    assert {
        row.id for row in warehouse.read(ANOMALIES).filter("notified").collect()
    } == {2, 3}
    for cycle_name in "bc":
        alerts.run_alerts(warehouse, channels_df, cycle_name)
    sent_df = warehouse.read(schemas.SENT_ALERTS).select("cycle", "anomaly_id")
    assert sorted(sent_df.collect()) == [("a", 2), ("b", 1)]
    assert warehouse.read(OUTBOX).count() == 2


@pytest.mark.parametrize("history", [[], [offer(1, 1, 100)]])
def test_unrouted_anomalies_are_marked_notified_only_if_channel_has_offers(
    warehouse, tmp_path, history
):
    rows = {
        PRODUCTS: [product(1), product(2, "sem canal")],
        ANOMALIES: [anomaly(1, 2, -50.0)],
    }
    rows |= {ALERT_CHANNELS: [channel("geral", 1, "telas")], PRICE_HISTORY: history}
    alerts.run_alerts(
        warehouse, stored(warehouse, tmp_path / "in", rows).read(ALERT_CHANNELS), "a"
    )
    assert not warehouse.snapshot().has(OUTBOX)
    assert warehouse.read(ANOMALIES).first().notified == bool(history)


def test_daily_summary_contains_expected_metrics(spark, data_dir):
    summaries = collect_dicts(alert_queries.daily_summary(spark, data_dir))
    for summary in summaries:
        message = json.loads(summary.pop("payload"))
        (embed,) = message["embeds"]
        counts = [
            summary[name] for name in ("product_count", "offers_24h", "anomaly_count")
        ]
        actual_fields = [(field["value"], field["inline"]) for field in embed["fields"]]
        assert actual_fields == [(str(count), True) for count in counts]
        assert embed["color"] == 3447003 and "content" not in message
    assert_same_rows(
        summaries, query_duckdb(data_dir, alerts_sql.DAILY_SUMMARY_FIGURES)
    )


def test_summary_is_sent_once_per_report_time(spark, warehouse):
    history = [
        offer(n, 1, 9, hours_ago=hours) for n, hours in enumerate((0, 22.9, 23, 90))
    ]
    with warehouse.change() as txn:
        txn.append(PRICE_HISTORY, make_dataframe(spark, PRICE_HISTORY, history))
    channels_df = make_dataframe(
        spark, ALERT_CHANNELS, [channel("a", 1, None), channel("b", 2, None)]
    )
    for _ in range(2):
        summaries_df = alerts.send_daily_summary(
            warehouse, channels_df, NOON + timedelta(hours=1)
        )
    assert summaries_df.first().offers_24h == 2
    assert warehouse.read(OUTBOX).count() == 2
