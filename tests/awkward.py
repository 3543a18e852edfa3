"""A small edge-case dataset with many ties, nulls, boundary values and orphaned foreign keys.

All data is synthetic, including the malformed pages and the webhooks.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta
from math import inf, nan
from random import Random

from offerlens.sources import schemas
from tests.tables import (
    NOON,
    SITE,
    anomaly,
    channel,
    listing,
    offer_card,
    make_product_page,
    product,
)

CATEGORIES = [
    "telas",
    "Telas",
    "calçados",
    "fones",
    "quieta",
    "",
    "sem/canal=1",
    "c" * 51,
]
STORES = ["Loja", "loja", "Loja ", "Café", "Cafe\N{COMBINING ACUTE ACCENT}"]
STORES += ["Ａ", "😀", "", None, "s" * 201]
PRICES = [
    97,
    96.99,
    90,
    89.99,
    80,
    70,
    69.99,
    100,
    100,
    585.65,
    1234567.5,
    0,
    -5,
    99.96,
]
MEANS = [100, 100, 100, 100, 720.8, 0, None, -8]
SLUGS = [f"p{i}" for i in range(1, 41)] + ["P1", "a/b", "x" * 200, "y" * 201]

PRICE_TEXTS = [
    "R$ 1.299,90",
    "R$&nbsp;1.299,90",
    "R$\N{NO-BREAK SPACE}2,67",
    "R$2,68",
    "de R$ 20,00 por R$ 10,00",
    "<small>R$</small> 1<!-- R$ 5,00 -->5<sup>,50</sup>",
    "<script>'R$ 1,00'</script>R&#36; 7,009",
    "R$ .,50",
    "R$ 100",
    "R$ 0,00",
    "grátis",
    "R$ 9.999.999.999,99",
]
PAGE_HEADS = [
    "<h1>\N{NO-BREAK SPACE} Um &amp; <i>dois</i><style>b{}</style>\n</h1><h1>Outro</h1>",
    '<div class="xHerox"></div><img src=no><ul class="a gallery"><li><img src="1?a&amp;b"></ul>'
    "<H1>Alto</H1>",
    '<p class="swiper-slide"><img src=no></p><p CLASS="a swiper"><img data-src=x></p><h1></h1>',
    "<!-- <h1>Oculto</h1> --><h1 title='a>b'>" + "😀" * 500 + "</h1>",
    "<h1>" + "t" * 501 + "</h1>",
    "<h2>Sem título</h2>",
]


def _random_timestamp(rng: Random) -> datetime | None:
    """Return a tie-prone timestamp on or near an hour, day or report window boundary, or None."""
    if rng.random() < 0.01:
        return None
    lookback = timedelta(days=rng.choice([0, 0, 0, 1, 1, *range(2, 30), 113]))
    lookback += timedelta(
        hours=rng.choice([0, 0, 3, 9.5, 12]), microseconds=rng.choice([0, 0, 0, 1])
    )
    return NOON - lookback


def _products(rng: Random) -> list[dict]:
    return [
        product(
            product_id,
            (
                "quieta"
                if 30 < product_id <= 40
                else rng.choice(CATEGORIES[:4] * 2 + CATEGORIES[5:])
            ),
            slug=slug,
            title=rng.choice(
                [f"Item {product_id}"] * 6 + ["", "😀" * 500, "t" * 501, 'a "b" \\ c']
            ),
            permalink=rng.choice([None, "", f"{SITE}/s/{slug}"]),
            thumbnail=rng.choice([None, "foto.jpg"]),
            created_at=rng.choice(
                [
                    None,
                    _random_timestamp(rng),
                    datetime(2020, 1, 1),
                    datetime(2030, 1, 1),
                ]
            ),
            updated_at=rng.choice([None, NOON, _random_timestamp(rng)]),
        )
        for product_id, slug in enumerate(SLUGS, 1)
    ]


def _history(rng: Random) -> list[dict]:
    rows = [
        dict(
            product_id=1 if rng.random() < 1 / 3 else rng.choice([*range(3, 45), 999]),
            store_name=rng.choice(STORES),
            price=rng.choice(PRICES),
            avg_price=rng.choice(MEANS),
            min_price=rng.choice([70, 100, None]),
            max_price=rng.choice([100, 100, 900, None]),
            num_stores=rng.choice([1, 1, 2, 7, 0, None]),
            collected_at=_random_timestamp(rng),
        )
        for _ in range(900)
    ]
    rows += rng.choices(rows, k=40) + [dict(product_id=999, price=1, num_stores=99)]
    rows += [dict(product_id=2, price=5, avg_price=0, collected_at=NOON)]
    return [row | {"id": 3 * i - 50} for i, row in enumerate(rows)]


def _make_anomalies(rng: Random) -> list[dict]:
    discounts = [
        -30.0,
        -30.1,
        -20.0,
        -20.1,
        -12.25,
        -12.35,
        -0.04,
        4.0,
        None,
        nan,
        -inf,
    ]
    return [
        anomaly(
            anomaly_id,
            1 if rng.random() < 1 / 3 else rng.choice([*range(2, 31), 999, None]),
            rng.choice(discounts),
            title=rng.choice(["Antigo"] * 8 + ["é" * 81, None, "t" * 501]),
            store_name=rng.choice(STORES),
            price=rng.choice([*PRICES, None]),
            avg_price=rng.choice(MEANS),
            notified=rng.choice([False, False, False, True, None]),
            detected_at=rng.choice(
                [None, _random_timestamp(rng), _random_timestamp(rng)]
            ),
        )
        for anomaly_id in range(220)
    ]


def _models(rng: Random) -> list[dict]:
    invalid_overrides = [
        dict(first_day=None),
        dict(first_day=date(2025, 6, 30), last_day=date(2025, 6, 30)),
        dict(noise=nan),
        dict(slope=inf),
        dict(weekly=[0.1, 0.2]),
        dict(weekly=[0.0] * 5 + [None]),
        dict(slope_changes=None),
        dict(slope_changes=[None]),
        dict(slope_changes=[dict(start_t=0.5, delta=nan)]),
    ]
    models = [
        dict(
            slug=slug,
            first_day=date(2025, 3, 1),
            last_day=date(2025, 6, 30)
            - timedelta(rng.choice([-3, 0, 0, 0, 1, 16, 23, 24, 100])),
            y_scale=rng.choice([100.0, 100.0, 731.17, -100.0]),
            intercept=rng.choice([1.0, 0.9999, 0.02675, rng.random()]),
            slope=rng.choice([0.0, 0.0, rng.gauss(0, 0.3)]),
            slope_changes=[
                dict(start_t=rng.uniform(0, 1.4), delta=rng.gauss(0, 0.1))
                for _ in range(rng.choice([0, 0, 3, 25]))
            ],
            weekly=[rng.gauss(0, 0.01) for _ in range(rng.choice([0, 6]))],
            noise=rng.choice([0.0, 0.0001, 0.02, -0.02]),
        )
        for slug in [*SLUGS[:12], *SLUGS[14:], "desconhecido"]
    ]
    for model, override in zip(models[15:], invalid_overrides):
        model.update(override)
    return models


def _make_channels() -> list[dict]:
    return [
        channel("rascunho", 1, "telas", webhook="https://hooks.example/COLE_O_WEBHOOK"),
        channel(
            "geral", 3, "telas,\tcalçados\N{NO-BREAK SPACE},,telas,quieta", role_id="71"
        ),
        channel("achados", 2, " calçados,quieta,vazia", role_id=""),
        channel("som", 4, "fones,TELAS", role_id=None),
        channel("pausado", 5, "Telas", webhook=""),
        channel("sem-destino", 6, "Telas", webhook=None),
        channel("avisos", 7, None, role_id="72"),
    ]


def _make_requests(rng: Random) -> list[dict]:
    routes = [
        "products",
        "product",
        "prices",
        "compare",
        "predict",
        "anomalies",
        "stats",
        "Stats",
    ]
    numeric_args = [None] * 6 + [
        "1",
        "2",
        "7",
        "020",
        "45",
        "200",
        "201",
        "365",
        "366",
        "500",
        "501",
    ]
    numeric_args += [
        "0",
        "-1",
        "",
        "1.5",
        "+3",
        " 3",
        "3\n",
        "٣",
        "999999999",
        "0000000001",
    ]
    return [
        dict(
            request_id=request_id,
            route=rng.choice(routes + ["products", "predict"] * 2),
            slug=rng.choice(
                ["p1"] * 15 + SLUGS + [None, " p1", "desconhecido", "nenhum"] * 2
            ),
            category=rng.choice([None, "", "telas", "TELAS", "calçados"]),
            limit_arg=rng.choice(numeric_args),
            offset_arg=rng.choice(numeric_args),
            days_arg=rng.choice(numeric_args),
        )
        for request_id in range(900)
    ]


def _make_captures(rng: Random) -> tuple[list[dict], list[dict]]:
    slugs = ["p1", "P1", "p3", "a/b", "novo", "Novo", "outro", "z" * 210]
    edge_case_cards = (
        '<div data-testid="product-card"><a href="/s/p9?x=/lead"></a><a href="/s/p9"></a></div>'
        '<div data-testid="product-card"><a name="top"></a><A HREF=\'/s/p1?a&amp;b\'></A></div>'
        '<div data-testid="product-card">sem link</div><a href="/s/fora"></a>'
        '<div data-testid="product-cards"><a href="/s/quase"></a></div>'
        '<!-- <div data-testid="product-card"><a href="/s/oculto"></a></div> -->'
        '<DIV DATA-TESTID=product-card><a href="https://outra.example/s/p1"></a></DIV>'
        '<div data-testid="product-card"><a href="/sem-slug">'
    )
    failure_overrides = [{}] * 12 + [
        dict(http_status=400),
        dict(http_status=None),
        dict(html=None),
    ]
    listings, pages = [], []
    for round_no in (-8, 1, 2, 5):
        for search_id in (1, 1, 2, 3, 4, 5, 9):
            for page_no in (1, 2, 3):
                listed_slugs = rng.sample(slugs, 3)
                row = listing(
                    len(listings),
                    round_no,
                    *listed_slugs,
                    search_id=search_id,
                    page_no=page_no,
                )
                row["html"] += rng.choice(["", edge_case_cards])
                listings.append(row | rng.choice(failure_overrides))
                for slug in rng.sample(listed_slugs, 2):
                    cards = [
                        offer_card(rng.choice(STORES) or "", rng.choice(PRICE_TEXTS))
                        for _ in range(rng.choice([0, 1, 3, 4, 6]))
                    ]
                    cards += rng.choice(
                        [cards[:1]] * 12 + [[offer_card("A", "R$ 10000000000,00")]]
                    )
                    html = rng.choice(PAGE_HEADS[:4] * 3 + PAGE_HEADS) + "".join(cards)
                    row = make_product_page(
                        len(pages), round_no, slug, search_id=search_id
                    )
                    row["html"] = html.removesuffix(rng.choice(["", "</b></div>"]))
                    row["url"] = rng.choice([row["url"]] * 9 + [f"{SITE}/sem-slug"])
                    pages.append(row | rng.choice(failure_overrides))
    pages.append(make_product_page(len(pages), 3, "sem-lista"))
    return listings + rng.choices(listings, k=8), pages + rng.choices(pages, k=20)


def tables() -> dict[schemas.Table, list[dict]]:
    rng = Random(7)
    searches = [
        (1, "\N{EM SPACE}telas\t", "tela  4k+&"),
        (2, "nova", " "),
        (3, "fones", None),
    ]
    searches += [(4, "fones", ""), (5, "c" * 51, "longa")]
    listings, pages = _make_captures(rng)
    return {
        schemas.CATEGORY_SEARCHES: [
            dict(zip(schemas.CATEGORY_SEARCHES.columns, search)) for search in searches
        ],
        schemas.LISTING_PAGES: listings,
        schemas.PRODUCT_PAGES: pages,
        schemas.PRODUCTS: _products(rng),
        schemas.PRICE_HISTORY: _history(rng),
        schemas.ANOMALIES: _make_anomalies(rng),
        schemas.SAVED_MODELS: _models(rng),
        schemas.ALERT_CHANNELS: _make_channels(),
        schemas.API_REQUESTS: _make_requests(rng),
    }
