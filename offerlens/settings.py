"""Deployment settings for the source site and the isolation forest models."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass, replace
from urllib.parse import urlsplit


@dataclass(frozen=True)
class Site:
    """Settings for the crawled price comparison site.

    A product card has one of the ``product_cards`` as its ``data-testid``. The class of an offer
    card contains one of the ``offer_cards``.
    """

    address: str = "https://www.vitrine.example"
    pages_per_search: int = 2
    product_cards: tuple[str, ...] = ("product-card",)
    offer_cards: tuple[str, ...] = ("OfferCardMin_OfferCardWrapper",)

    def __post_init__(self) -> None:
        parts = urlsplit(self.address)
        if parts.scheme not in ("http", "https") or not parts.netloc or parts.path:
            raise ValueError(
                f"a site address reads like https://host, not {self.address!r}"
            )
        if self.pages_per_search < 1:
            raise ValueError("a search needs at least one listing page")
        if not all(
            (
                self.product_cards,
                self.offer_cards,
                *self.product_cards,
                *self.offer_cards,
            )
        ):
            raise ValueError(
                "both kinds of card need a marker, and no marker may be empty"
            )

    def with_markers(
        self, product_cards: Sequence[str], offer_cards: Sequence[str]
    ) -> Site:
        """Return a copy with additional product and offer card markers."""
        return replace(
            self,
            product_cards=(*self.product_cards, *product_cards),
            offer_cards=(*self.offer_cards, *offer_cards),
        )

    @property
    def slug_pattern(self) -> str:
        """Regex that matches ``host/section/slug`` in a product URL and captures the slug."""
        host = urlsplit(self.address).netloc.removeprefix("www.")
        return re.escape(host) + "/[^/]+/([^?]+)"


@dataclass(frozen=True)
class ForestSettings:
    """Per-category isolation forest hyperparameters; ``flagged_share`` is the contamination."""

    trees: int = 100
    sample_size: int = 256
    seed: int = 42
    flagged_share: float = 0.05

    def __post_init__(self) -> None:
        if not 1 <= self.trees <= 1000:
            raise ValueError("a forest has between 1 and 1000 trees")
        if not 2 <= self.sample_size <= 1024:
            raise ValueError("a tree is grown from between 2 and 1024 offers")
        if self.seed < 0:
            raise ValueError("the seed must not be negative")
        if not 0 < self.flagged_share <= 0.5:
            raise ValueError("the flagged share is above 0 and at most one half")


DEFAULT_SITE = Site()
DEFAULT_FOREST = ForestSettings()
