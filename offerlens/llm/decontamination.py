"""Template-based benchmark decontamination using only Spark SQL functions.

Numbers, names and units are masked with typed placeholders, so "Tom ran 3 miles" and "Ana ran 12
km" share a template. Sliding windows of template tokens are hashed and joined to the benchmark's
windows. Aligned windows form a match, which is accepted if its slots are filled consistently: slot
values in the item should map one-to-one to slot values in the document.

Tokens are runs of letters, numbers, and currency or percent signs; case, whitespace and
punctuation are ignored. Any capitalised word is treated as a name. An all-uppercase or
all-lowercase copy has no such words, so each item is also indexed with its names unmasked.

Many items may share *boilerplate* windows, such as a common instruction. Items with identical
boilerplate are looked up through one representative, so a document containing that phrase is not
joined to every one of them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerlens.llm.frames import assign_row_keys, stored, exclude_keys
from offerlens.operators.relational import (
    broadcast_by_row_count,
    lookup,
    bloom_prefilter,
)

# English number words, and the units that are recognised after a number, in the singular.
NUMBER_WORDS = (
    "zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen "
    "sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety "
    "hundred thousand million billion"
).split()
UNITS = (
    "mm cm m km millimeter millimetre centimeter centimetre meter metre kilometer kilometre "
    "inch inches ft foot feet yard mile mph kph "
    "mg g kg milligram gram kilogram ton tonne oz ounce lb pound "
    "ml l milliliter millilitre liter litre cup pint quart gallon "
    "sec second min minute h hr hour day week month year "
    "cent dollar euro peso rupee yen yuan percent degree"
).split()

_TOKEN_PATTERN = r"[\p{L}\p{M}]++|\p{Nd}++(?:[.,]\p{Nd}++)*+|[\p{Sc}%]"
# These patterns expect a single space before each token. The leading space speeds up the search.
_NAME_PATTERN = r" \p{Lu}\p{M}*+\p{Ll}[^ ]*+"
_NUMBER_PATTERN = rf" (?:\p{{Nd}}[^ ]*+|(?i:{'|'.join(NUMBER_WORDS)})(?![^ ]))"
_UNIT_PATTERN = rf" <NUMBER> (?:[\p{{Sc}}%]|(?i:(?:{'|'.join(UNITS)})s?)(?![^ ]))"
_CURRENCY_PREFIX_PATTERN = r" \p{Sc} <NUMBER>"
_MAX_BROADCAST_WINDOWS = 50_000


@dataclass(frozen=True)
class MatchRule:
    """Thresholds for deciding whether a document contains a benchmark item.

    Windows have ``window`` tokens (a shorter item is a single window) and need at least
    ``min_words`` non-placeholder tokens; an item with no such window is too generic and never
    matches. Matches with a slot consistency of at least ``min_consistency`` must together cover
    ``min_tokens`` of the item's tokens, or a ``min_share`` fraction of a short item. A window shared
    by more than ``stock_items`` items is treated as boilerplate.
    """

    window: int = 8
    min_words: int = 3
    min_tokens: int = 13
    min_share: float = 0.8
    min_consistency: float = 0.8
    stock_items: int = 16

    def __post_init__(self) -> None:
        if not 1 <= self.min_words <= self.window:
            raise ValueError("need 1 <= min_words <= window")


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, rule: MatchRule = MatchRule()
) -> DataFrame:
    """Check every document against a ``benchmark`` with item_id and text columns.

    Returns one row per document with doc_id, contaminated and the number of matches, n_items. It
    also includes item_id, coverage, slot_consistency and reparameterised for the item with the
    highest coverage (ties go to the lowest id); these four are null for clean documents.

    Null and empty texts on either side never match. Items with identical text are deduplicated to
    the lowest id. Items matched only through the same boilerplate windows also count once, as the
    shortest item. Duplicate documents each get the same result.
    """
    keyed_docs = assign_row_keys(docs)
    details = F.struct("item_id", "coverage", "slot_consistency", "reparameterised")
    best_match = F.min_by(
        details, F.struct(-F.col("coverage"), F.isnull("item_id"), "item_id", "item")
    )
    matches = _find_matched_items(keyed_docs, benchmark, rule).groupBy("key")
    matches = matches.agg(F.count("*").alias("n_items"), best_match.alias("best"))
    return keyed_docs.join(matches, "key", "left").select(
        "row.doc_id",
        F.isnotnull("n_items").alias("contaminated"),
        F.coalesce("n_items", F.lit(0)).alias("n_items"),
        "best.*",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: MatchRule = MatchRule()
) -> DataFrame:
    """Drop documents flagged by :func:`find_contamination`, preserving all input columns."""
    keyed_docs = assign_row_keys(docs)
    return exclude_keys(keyed_docs, _find_matched_items(keyed_docs, benchmark, rule))


def mask_tokens(tokens: Column, mask_names: bool = True) -> Column:
    """Replace values with ``<NUMBER>``, ``<UNIT>`` and, optionally, ``<NAME>`` placeholders.

    Tokens are uppercased because, unlike lowercasing, this makes the German sharp s match "SS".
    """
    text = F.concat(F.lit(" "), F.array_join(tokens, " "))
    text = F.regexp_replace(text, _NUMBER_PATTERN, " <NUMBER>")
    text = F.regexp_replace(text, _UNIT_PATTERN, " <NUMBER> <UNIT>")
    text = F.regexp_replace(text, _CURRENCY_PREFIX_PATTERN, " <UNIT> <NUMBER>")
    if mask_names:
        text = F.regexp_replace(text, _NAME_PATTERN, " <NAME>")
    return F.split(F.upper(F.ltrim(text)), " ")


def tokenize(text: Column | str) -> Column:
    """Extract words, numbers and unit symbols from a text without normalising them."""
    return F.regexp_extract_all(text, F.lit(_TOKEN_PATTERN), 0)


def _find_matched_items(
    keyed_docs: DataFrame, benchmark: DataFrame, rule: MatchRule
) -> DataFrame:
    """Return one row per matching (document, benchmark item) pair."""
    index = stored(_build_item_windows(benchmark, rule))
    index_widths = sorted(
        width for (width,) in index.select("width").distinct().collect()
    )
    tokenized = keyed_docs.select("key", tokenize("row.text").alias("tokens"))
    tokenized = tokenized.withColumn("template", mask_tokens(F.col("tokens")))
    widths = F.explode(F.lit(index_widths or [rule.window]))
    windows = _hash_windows(tokenized.withColumn("width", widths), rule)
    candidates = bloom_prefilter(windows, index.select("hash")).select(
        "key",
        "hash",
        F.col("at").alias("doc_at"),
        _slice_window("tokens").alias("found"),
    )
    hits = _join_windows(candidates, index, rule)

    group_cols = ["key", "item", "item_id", "n_tokens"]
    aligned = hits.select(
        *group_cols,
        "at",
        (F.col("doc_at") - F.col("at")).alias("shift"),
        F.posexplode(F.arrays_zip("template", "tokens", "found")).alias(
            "step", "token"
        ),
    )
    slot_pair = F.struct(
        F.upper("token.tokens").alias("was"), F.upper("token.found").alias("is")
    )
    # Both collected sets are bounded by the item's length.
    matches = aligned.groupBy(*group_cols, "shift").agg(
        F.collect_set(F.col("at") + F.col("step")).alias("covered"),
        F.collect_set(F.when(F.col("token.template").startswith("<"), slot_pair)).alias(
            "slots"
        ),
    )
    n_distinct = F.least(
        *(F.size(F.array_distinct(f"slots.{side}")) for side in ("was", "is"))
    )
    consistency = F.coalesce(F.try_divide(n_distinct, F.size("slots")), F.lit(1.0))
    changed = F.exists("slots", lambda slot: slot["was"] != slot["is"])
    covered_positions = matches.filter(consistency >= rule.min_consistency).select(
        *group_cols,
        consistency.alias("consistency"),
        changed.alias("changed"),
        F.explode("covered"),
    )
    item_scores = covered_positions.groupBy(*group_cols).agg(
        F.size(F.collect_set("col")).alias("n_covered"),
        F.min("consistency").alias("slot_consistency"),
        F.bool_or("changed").alias("reparameterised"),
    )
    item_scores = item_scores.withColumn(
        "coverage", F.col("n_covered") / F.col("n_tokens")
    )
    return item_scores.filter(
        (F.col("n_covered") >= rule.min_tokens) | (F.col("coverage") >= rule.min_share)
    )


def _join_windows(windows: DataFrame, index: DataFrame, rule: MatchRule) -> DataFrame:
    """Join document windows to benchmark item windows by hash.

    The boilerplate windows of a non-representative item are joined only to documents that already
    match one of that item's other windows.
    """

    def join_on_hash(df: DataFrame, entries: DataFrame) -> DataFrame:
        return df.join(
            broadcast_by_row_count(entries, entries.count(), _MAX_BROADCAST_WINDOWS),
            "hash",
        )

    item_counts = index.groupBy("hash").agg(F.count_distinct("item").alias("n"))
    boilerplate = lookup(
        index, item_counts.filter(F.col("n") > rule.stock_items).drop("n"), "hash"
    )
    if boilerplate.isEmpty():
        return join_on_hash(windows, index)
    deferred = stored(
        boilerplate.join(_select_representatives(boilerplate), "item", "anti")
    )
    windows = stored(windows)
    hits = join_on_hash(windows, stored(index.join(deferred, ["item", "hash"], "anti")))
    deferred_candidates = hits.select("key", "item").distinct().join(deferred, "item")
    return hits.unionByName(windows.join(deferred_candidates, ["key", "hash"]))


def _select_representatives(boilerplate: DataFrame) -> DataFrame:
    """Select the shortest item among those with the same boilerplate and slot equality pattern."""

    def get_slot_value(template_token: Column, token: Column) -> Column:
        return F.when(template_token.startswith("<"), F.upper(token))

    slots = F.array_compact(F.zip_with("template", "tokens", get_slot_value)).alias(
        "slots"
    )
    sorted_windows = F.sort_array(F.collect_list(F.struct("at", "hash", slots)))
    items = boilerplate.groupBy("item", "item_id", "n_tokens").agg(
        sorted_windows.alias("windows")
    )
    items = items.withColumn("values", F.flatten("windows.slots"))
    slot_pattern = F.transform(
        "values", lambda value: F.array_position("values", value)
    )
    shortest = F.min_by(
        "item", F.struct("n_tokens", F.isnull("item_id"), "item_id", "item")
    )
    return (
        items.groupBy("windows.hash", slot_pattern)
        .agg(shortest.alias("item"))
        .select("item")
    )


def _build_item_windows(benchmark: DataFrame, rule: MatchRule) -> DataFrame:
    """Build hashed windows for each distinct item, with and without name masking."""
    items = benchmark.groupBy("text").agg(F.min("item_id").alias("item_id"))
    items = items.select(
        F.xxhash64("text").alias("item"), "item_id", tokenize("text").alias("tokens")
    )
    templates = F.array(
        *(mask_tokens(F.col("tokens"), mask_names) for mask_names in (True, False))
    )
    items = items.filter(F.size("tokens") > 0).select(
        "*",
        F.size("tokens").alias("n_tokens"),
        F.least(F.size("tokens"), F.lit(rule.window)).alias("width"),
        F.explode(templates).alias("template"),
    )
    windows = _hash_windows(items, rule).withColumns(
        {name: _slice_window(name) for name in ("tokens", "template")}
    )
    word_count = F.size(F.filter("template", lambda token: ~token.startswith("<")))
    return windows.filter(word_count >= rule.min_words).distinct()


def _hash_windows(df: DataFrame, rule: MatchRule) -> DataFrame:
    """Emit one row per window of ``width`` template tokens, with its start ``at`` and ``hash``."""
    max_start = F.size("template") - F.col("width")
    windows = df.withColumn(
        "at", F.explode(F.when(max_start >= 0, F.sequence(F.lit(0), max_start)))
    )
    # Unrolled because higher-order functions do not support codegen. Nulls do not affect the hash.
    tokens = [
        F.when(F.col("width") > offset, F.get("template", F.col("at") + offset))
        for offset in range(rule.window)
    ]
    return windows.withColumn("hash", F.xxhash64(*tokens))


def _slice_window(column: str) -> Column:
    return F.slice(column, F.col("at") + 1, F.col("width"))
