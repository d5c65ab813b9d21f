"""Extract a web page's main text as its maximum-scoring subsequence (Pasternack and Roth, 2009).

A word's score is the probability that words of its kind are in the content region. A tag's penalty
is `TAG_COST` times the probability that tags of its kind are not. Probabilities are estimated from
labelled pages in one Spark aggregation. A linear scan then finds each page's best region without
a shuffle.
"""

import itertools
from collections import Counter
from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import inline, make_valid_utf8

from podium.llm.columns import text_or_empty
from podium.llm.html_tokens import LAYOUT_TAGS, PROSE_TAGS, Token, tokenize
from podium.llm.sampling import sample_by_key
from podium.llm.workers import make_row_udf

Weights = Mapping[tuple[str, str], float]

# Penalty, measured in words, for a tag that is certain to be outside the content.
TAG_COST = 3.25

_ZONES = ("inside", "outside", "unmarked")
_WORD_KINDS = ("word", "headline word", "stray word", "link word", "furniture word")
_TAG_KINDS = (*sorted(PROSE_TAGS | LAYOUT_TAGS), "a", "inline tag", "furniture tag")
_TOKEN_COUNTS_TYPE = pa.list_(
    pa.struct(
        {"zone": pa.string(), "kind": pa.string(), "kept": pa.bool_(), "n": pa.int64()}
    )
)


def _content_prior(zone: str, kind: str) -> float:
    """Return the prior probability that a token of this zone and kind is in the content region."""
    if zone == "outside" or kind == "furniture word":
        return 1e-6
    if kind == "link word":
        return 0.1
    if kind == "a":
        return 0.97 if zone == "inside" else 0.8
    if zone == "inside" or kind in ("word", "headline word"):
        return 0.999
    if kind == "stray word":
        return 0.3
    return 0.2 if kind in LAYOUT_TAGS or kind == "furniture tag" else 0.95


def _detect_zones(tokens: Sequence[Token]) -> tuple[str, str]:
    """Return the zone labels for tokens outside and inside an element marked as the article."""
    has_article = any(
        t.in_article and t.kind != "link word" and t.text.strip() for t in tokens
    )
    return ("outside", "inside") if has_article else ("unmarked", "unmarked")


def _token_size(token: Token) -> int:
    return token.words if token.kind in _WORD_KINDS else 1


def _collect_block_texts(tokens: Iterable[Token]) -> dict[int, str]:
    """Return the text of each non-empty block, keyed by block index."""
    texts = (
        (block, " ".join("".join(token.text for token in block_tokens).split()))
        for block, block_tokens in itertools.groupby(tokens, lambda token: token.block)
    )
    return {block: text for block, text in texts if text}


def find_max_subarray(scores: Iterable[float]) -> range:
    """Return the index range of the first maximum-sum subarray; empty if no sum is positive."""
    best_range = range(0)
    best_sum = 0.0
    start = 0
    current_sum = 0.0
    for end, score in enumerate(scores, 1):
        current_sum += score
        if current_sum <= 0:
            start, current_sum = end, 0.0
        elif current_sum > best_sum:
            best_range = range(start, end)
            best_sum = current_sum
    return best_range


def extract_page_text(page: str, weights: Weights) -> str:
    """Return the blocks that overlap the page's highest-scoring region, joined by blank lines."""
    tokens = tokenize(page)
    zones = _detect_zones(tokens)
    region = find_max_subarray(
        weights[zones[t.in_article], t.kind] * _token_size(t) for t in tokens
    )
    if not region:
        return ""
    first = tokens[region[0]].block
    last = tokens[region[-1]].block
    return "\n\n".join(
        _collect_block_texts(
            t for t in tokens if t.text and first <= t.block <= last
        ).values()
    )


def _extract_article_text(page: str) -> str:
    return "\n\n".join(
        _collect_block_texts(
            token for token in tokenize(page) if token.in_article
        ).values()
    )


def _count_tokens(page: str, content: str) -> list[tuple[str, str, bool, int]]:
    """Count a labelled page's tokens. Pages with article markup also count towards the `unmarked` zone."""
    tokens = tokenize(page)
    content_texts = {" ".join(block.split()) for block in content.split("\n\n")}
    content_blocks = [
        block
        for block, text in _collect_block_texts(tokens).items()
        if text in content_texts
    ]
    zones, counts = _detect_zones(tokens), Counter()
    for token in tokens if content_blocks else ():
        is_content = (
            content_blocks[0] <= token.block <= content_blocks[-1]
            and token.kind != "furniture word"
        )
        for zone in {zones[token.in_article], "unmarked"}:
            counts[zone, token.kind, is_content] += _token_size(token)
    return [(*key, n) for key, n in counts.items()]


def _valid_utf8_text(col_name: str) -> Column:
    return make_valid_utf8(text_or_empty(col_name))


def label_by_markup(
    pages: DataFrame, key: str = "page_id", max_pages: int = 2_000
) -> DataFrame:
    """Label a sample of up to `max_pages` keys from their article markup, dropping pages without any."""
    content = make_row_udf(_extract_article_text, pa.string())(
        _valid_utf8_text("html")
    ).alias("content")
    return (
        sample_by_key(pages, key, max_pages)
        .select("html", content)
        .filter("content != ''")
    )


def fit_weights(labelled: DataFrame) -> Weights:
    """Estimate a weight for each zone and token kind from pages' `html` and labelled `content`.

    Blocks in `content` are separated by blank lines. Pages with no matching block are ignored,
    and unseen combinations of zone and kind fall back to the prior.
    """
    count_udf = make_row_udf(_count_tokens, _TOKEN_COUNTS_TYPE)
    page_counts = labelled.select(
        count_udf(_valid_utf8_text("html"), _valid_utf8_text("content")).alias("counts")
    )
    totals = (
        page_counts.select(inline("counts"))
        .groupBy("zone", "kind", "kept")
        .agg(F.sum("n"))
    )
    counts = Counter({tuple(key): n for *key, n in totals.collect()})

    def compute_weight(zone: str, kind: str) -> float:
        n_content = counts[zone, kind, True]
        n_non_content = counts[zone, kind, False]
        content_prob = (n_content + _content_prior(zone, kind)) / (
            n_content + n_non_content + 1
        )
        return content_prob if kind in _WORD_KINDS else -TAG_COST * (1 - content_prob)

    return {
        (zone, kind): compute_weight(zone, kind)
        for zone in _ZONES
        for kind in (*_WORD_KINDS, *_TAG_KINDS)
    }


def extract_main_text(
    pages: DataFrame, weights: Weights, output: str = "text"
) -> DataFrame:
    """Add the main text of each page's `html`; empty if the HTML is null or has no main text.

    Character references are decoded and whitespace within a block is collapsed. Boilerplate nested
    in the highest-scoring region is excluded. Ties go to the earliest region.
    """
    extract_udf = make_row_udf(
        lambda page: extract_page_text(page, weights), pa.string()
    )
    return pages.withColumn(output, extract_udf(_valid_utf8_text("html")))
