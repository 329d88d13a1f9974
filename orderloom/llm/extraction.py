"""Extract a page's main text as its maximum-scoring contiguous sequence of tokens.

Words score positively and tags negatively (Pasternack and Roth, "Extracting Article Text from the
Web with Maximum Subsequence Segmentation"). A word's score is the fraction of its token kind that
is content on labelled pages, and a tag's score is the logarithm of that fraction. Spark aggregates
counts by kind; there are at most a few thousand kinds, regardless of corpus size. Extraction runs
per row and needs no shuffle.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import length, make_valid_utf8, pmod, xxhash64

from orderloom.llm import markup
from orderloom.llm.markup import Token
from orderloom.llm.rows import text_or_empty
from orderloom.llm.workers import ship_package, make_text_udf
from orderloom.runtime import repartition_small_input

TRAINING_PAGES = 20_000

# Token contexts: inside or outside the element that marks the article, or anywhere on any page.
_INSIDE = "inside"
_OUTSIDE = "outside"
_ANYWHERE = "anywhere"
# Smoothing pseudo-count: the prior for a token kind has the weight of this many labelled tokens.
_PRIOR_TOKENS = 10
_LAYOUT_TAGS = frozenset(
    f"<{slash}{name}>"
    for name in (*markup.CONTAINERS, "furniture")
    for slash in ("", "/")
)


@dataclass(frozen=True)
class TokenWeights:
    """Learned score per word or tag, keyed by context and kind. Unseen kinds use their prior."""

    learned: Mapping[tuple[str, str], float] = field(default_factory=dict)

    def scores(self, tokens: Sequence[Token]) -> Iterator[float]:
        """Yield the score of each token of a page."""
        for token, context in zip(tokens, _token_contexts(tokens)):
            weight = self.learned.get((context, token.kind)) or _token_weight(
                context, token.kind
            )
            yield weight if token.is_tag else weight * token.words


def extract_main_text(pages: DataFrame, weights: TokenWeights) -> DataFrame:
    """Return ``page_id``, ``url``, the main ``text`` and its ``n_chars`` for each row of ``pages``.

    The highest-scoring region is expanded to whole blocks. Character references are decoded, and
    whitespace and block boundaries become single spaces. Null, empty or wordless ``html`` gives an
    empty text. Rows are processed independently, so ids may be null or duplicated; other columns
    are ignored.
    """
    extract_udf = make_text_udf(
        pages.sparkSession, partial(_extract_main_text_batch, weights=weights), "string"
    )
    input_pages = repartition_small_input(pages.select("page_id", "url", "html"))
    texts = input_pages.select(
        "page_id", "url", extract_udf(_valid_utf8_html()).alias("text")
    )
    return texts.withColumn("n_chars", length("text").cast("long"))


def fit_weights(labelled_pages: DataFrame) -> TokenWeights:
    """Fit token weights on ``html`` and ground-truth ``main_text``, skipping unlabelled pages."""
    ship_package(labelled_pages.sparkSession)
    counts = (
        labelled_pages.select(
            _valid_utf8_html(), make_valid_utf8(text_or_empty("main_text"))
        )
        .mapInArrow(
            _count_token_kinds,
            "place string, kind string, content bigint, total bigint",
        )
        .groupBy("place", "kind")
        .sum("content", "total")
    )
    return TokenWeights(
        {(row.place, row.kind): _token_weight(*row) for row in counts.collect()}
    )


def build_pseudo_labels(
    pages: DataFrame, sample_size: int = TRAINING_PAGES
) -> DataFrame:
    """Sample about ``sample_size`` pages by hash and label them from their own article markup.

    This replaces manual labelling: weights learned on pages with such markup transfer to the rest.
    """
    bucket = pmod(xxhash64("page_id", "url"), max(pages.count(), 1))
    sample = repartition_small_input(pages.filter(bucket < sample_size).select("html"))
    return sample.withColumn("main_text", extract_marked_article(pages.sparkSession))


def extract_marked_article(spark: SparkSession, with_headings: bool = True) -> Column:
    """Extract the text of the article or main element in the ``html`` column; empty if none."""
    extract_batch = partial(_extract_marked_article_batch, with_headings=with_headings)
    return make_text_udf(spark, extract_batch, "string")(_valid_utf8_html())


def find_max_score_region(scores: Iterable[float]) -> slice:
    """Return the first slice with the greatest positive sum (Kadane's algorithm); empty if none."""
    best_region = slice(0, 0)
    best_total = 0.0
    start = 0
    total = 0.0
    for position, score in enumerate(scores):
        if total <= 0:
            start, total = position, 0.0
        total += score
        if total > best_total:
            best_region = slice(start, position + 1)
            best_total = total
    return best_region


def _valid_utf8_html() -> Column:
    return make_valid_utf8(text_or_empty("html"))


def _token_contexts(tokens: Sequence[Token]) -> list[str]:
    if landmark := markup.find_article_landmark(tokens):
        return [_INSIDE if token.landmark >= landmark else _OUTSIDE for token in tokens]
    return [_ANYWHERE] * len(tokens)


def _token_weight(
    context: str, kind: str, n_content: int = 0, n_total: int = 0
) -> float:
    content_prob = (n_content + _PRIOR_TOKENS * _prior(context, kind)) / (
        n_total + _PRIOR_TOKENS
    )
    return math.log(content_prob) if kind.startswith("<") else content_prob


def _prior(context: str, kind: str) -> float:
    """Return the prior probability of content. Links outside running text count as navigation."""
    token_type, _, parent_block = kind.partition(" in ")
    if context == _OUTSIDE:
        return 0.05
    if token_type in ("link", "<a>", "</a>") and parent_block not in (
        "p",
        *markup.HEADINGS,
    ):
        return 0.1
    if context == _INSIDE:
        return 0.95
    return 0.1 if kind in _LAYOUT_TAGS else 0.8


def _extract_main_text_batch(pages: pa.Array, weights: TokenWeights) -> pa.Array:
    texts = []
    for tokens in map(markup.tokenize, pages.to_pylist()):
        selected_blocks = {
            token.block
            for token in tokens[find_max_score_region(weights.scores(tokens))]
        }
        texts.append(
            markup.plain_text(
                [token for token in tokens if token.block in selected_blocks]
            )
        )
    return pa.array(texts, pa.string())


def _extract_marked_article_batch(pages: pa.Array, with_headings: bool) -> pa.Array:
    texts = []
    for tokens in map(markup.tokenize, pages.to_pylist()):
        article_tokens = [
            token
            for token, context in zip(tokens, _token_contexts(tokens))
            if context == _INSIDE
        ]
        if not with_headings:
            article_tokens = [
                t
                for t in article_tokens
                if t.kind.rpartition(" ")[2] not in markup.HEADINGS
            ]
        texts.append(markup.plain_text(article_tokens))
    return pa.array(texts, pa.string())


def _count_token_kinds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    content_counts = Counter()
    total_counts = Counter()
    for html, main_text in (pair for batch in batches for pair in zip(*batch.columns)):
        tokens = markup.tokenize(html.as_py())
        labels = _label_tokens(tokens, " ".join(main_text.as_py().split()))
        for token, context, is_content in zip(tokens, _token_contexts(tokens), labels):
            count = 1 if token.is_tag else token.words
            for key in {(context, token.kind), (_ANYWHERE, token.kind)}:
                total_counts[key] += count
                content_counts[key] += count * is_content
    if total_counts:
        yield pa.RecordBatch.from_pylist(
            [
                {
                    "place": context,
                    "kind": kind,
                    "content": content_counts[context, kind],
                    "total": count,
                }
                for (context, kind), count in total_counts.items()
            ]
        )


def _label_tokens(tokens: Sequence[Token], main_text: str) -> list[bool]:
    """Label each token as content if it is in a block of the main text or is a tag among them."""
    matched_blocks, cursor = set(), 0
    for block_id, text in markup.iter_text_blocks(tokens):
        # A short block must match right at the cursor, since a menu may reuse the article's words.
        index = main_text.find(
            text, cursor, None if len(text) > 40 else cursor + len(text)
        )
        if index >= 0:
            matched_blocks.add(block_id)
            cursor = index + len(text) + 1
    content_indices = [
        index
        for index, token in enumerate(tokens)
        if token.words and token.block in matched_blocks
    ]
    if not content_indices:
        return []
    block_range = range(min(matched_blocks), max(matched_blocks) + 2)
    return [
        (
            content_indices[0] < index < content_indices[-1]
            or (token.block in block_range and token.kind not in _LAYOUT_TAGS)
            if token.is_tag
            else token.block in matched_blocks
        )
        for index, token in enumerate(tokens)
    ]
