"""Main text extraction from web pages, using a suffix array to detect each host's boilerplate.

The token streams of a host's pages are concatenated, and their suffix array identifies phrases that recur on many
distinct pages. Blocks covered by those phrases are removed as the host's template; all other blocks are kept.
Repetition can't detect user comments, or any boilerplate on a single-page host, so `html_blocks` first drops the
elements that the markup identifies as boilerplate.

A host that is too large for one task is split into shards, with the same result. Each shard's suffix array emits as
candidates the phrases that reach half the required fraction of its pages. Shards that don't emit a phrase account
for less than half the threshold, so a recurring phrase must get the other half from those that do, which limits the
candidates to a few pages' worth. All shards then count the candidates, and the threshold is applied to the totals.
The text is shuffled once, and every pass reuses that shuffle.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltrail.functions.numbers import total
from voltrail.functions.rows import to_aliased_columns
from voltrail.llm.batches import apply_to_texts
from voltrail.llm.html_blocks import parse_page
from voltrail.llm.suffix_arrays import TokenStream
from voltrail.scaling.joins import Lookup
from voltrail.settings import shuffle_partitions
from voltrail.sources.scratch import materialize

SHARD_BYTES = 2**22

_HOST = r"coalesce(lower(regexp_extract(url, '^\\s*(?:[^/?#]*//)?(?:[^/?#]*@)?([^/?#\\s]*)', 1)), '')"
_SHARD_KEY = ("host", "shard")
_LARGE_HOST_COLUMNS = ("host", "n_shards", "n_host_pages")
_PHRASE_COUNT_SCHEMA = (
    "host binary, n_shards bigint, n_host_pages bigint, phrase bigint, n bigint"
)
_RESULT_SCHEMA = "page_id bigint, url binary, text binary, n_template_blocks bigint"


@dataclass(frozen=True)
class RecurrenceThreshold:
    """A phrase is recurring if it appears on at least `min_pages` and `min_percent` of a host's distinct pages."""

    min_pages: int
    min_percent: int

    def pages_needed(self, n_pages: int) -> int:
        return max(self.min_pages, math.ceil(self.min_percent * n_pages / 100))


@dataclass(frozen=True)
class TemplateRule:
    """Marks a block as template if recurring phrases of `phrase_tokens` tokens cover `min_coverage` of its words.

    Articles quote each other, so the `in_articles` threshold, used for blocks that the markup places inside an
    article, is higher than the `elsewhere` threshold.
    """

    phrase_tokens: int = 5
    min_coverage: float = 2 / 3
    in_articles: RecurrenceThreshold = RecurrenceThreshold(min_pages=5, min_percent=80)
    elsewhere: RecurrenceThreshold = RecurrenceThreshold(min_pages=2, min_percent=30)

    @property
    def nomination(self) -> RecurrenceThreshold:
        return RecurrenceThreshold(
            1, min(self.in_articles.min_percent, self.elsewhere.min_percent) // 2
        )


def extract_main_text(
    pages: DataFrame,
    rule: TemplateRule = TemplateRule(),
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Extract the main text from each row of `pages` (`page_id`, `url`, `html`).

    Returns `page_id`, `url`, `text` and `n_template_blocks`. The text is the remaining blocks in page order, joined
    by a space; `n_template_blocks` counts the blocks removed as recurring. A page that would lose all its blocks, or
    an article that would lose most of its text, is treated as a duplicate rather than template and is left intact.

    Null HTML yields an empty text, and malformed HTML is parsed on a best-effort basis. Pages without a host are
    grouped as one host. Duplicate rows count as one page but each produce an output row, as do rows with a null id.
    Other columns are ignored, and empty input gives empty output. `shard_bytes` limits the HTML size per suffix
    array and does not affect the result.
    """
    spark = pages.sparkSession
    keyed = pages.selectExpr(
        "CAST(page_id AS bigint)", "CAST(url AS string)", "CAST(html AS string)"
    )
    keyed = keyed.select(
        "*",
        *to_aliased_columns({"host": _HOST, "page": "xxhash64(page_id, url, html)"}),
    )
    with_host_stats = _find_large_hosts(keyed, shard_bytes).join(
        keyed, "left", is_stored=True
    )

    blocks = apply_to_texts(
        spark, _parse_pages, "struct<blocks: binary, is_located: boolean>", "html"
    ).alias("read")
    key_columns = to_aliased_columns(
        {"url": "binary(url)", "host": "binary(host)", "shard": "pmod(page, n_shards)"}
    )
    parsed = with_host_stats.select(
        "page_id", "page", "n_shards", "n_host_pages", *key_columns, blocks
    )
    parsed = parsed.select("*", "read.*").drop("read")

    def clean_host(host_rows: pa.Table) -> pa.Table:
        shard = _Shard(host_rows, rule)
        n_pages = len(shard.distinct)
        min_pages = min(
            rule.in_articles.pages_needed(n_pages), rule.elsewhere.pages_needed(n_pages)
        )
        return shard.cleaned(*shard.stream.repeats(min_pages), n_pages)

    small_hosts = (
        parsed.filter("n_shards IS NULL")
        .groupBy("host")
        .applyInArrow(clean_host, _RESULT_SCHEMA)
    )
    cleaned = small_hosts.union(
        _remove_templates_by_shard(parsed.filter("n_shards IS NOT NULL"), rule)
    )
    return cleaned.selectExpr(
        "page_id", "CAST(url AS string)", "CAST(text AS string)", "n_template_blocks"
    )


class _Shard:
    """Some or all of a host's pages, with a token `stream` built from the `distinct` pages."""

    def __init__(self, rows: pa.Table, rule: TemplateRule):
        self._rows, self._rule = rows, rule
        _, first_indices, self._page_of_row = np.unique(
            rows["page"].to_numpy(), return_index=True, return_inverse=True
        )
        self.distinct = rows["blocks"].take(first_indices).to_pylist()
        self._is_located = rows["is_located"].take(first_indices).to_pylist()
        self.stream = TokenStream(self.distinct, rule.phrase_tokens)

    def cleaned(
        self, phrases: np.ndarray, page_counts: np.ndarray, n_host_pages: int
    ) -> pa.Table:
        """Return the rows with template blocks removed, given the host's recurring `phrases` and their page counts."""
        thresholds = {True: self._rule.in_articles, False: self._rule.elsewhere}
        coverage = {
            is_located: self.stream.coverage(
                phrases[
                    page_counts >= thresholds[is_located].pages_needed(n_host_pages)
                ]
            )
            for is_located in set(self._is_located)
        }
        texts, n_removed = [], []
        for i, (page, is_located) in enumerate(zip(self.distinct, self._is_located)):
            blocks = page.split(b"\n")
            content_blocks = list(
                compress(blocks, coverage[is_located][i] < self._rule.min_coverage)
            )
            if not content_blocks or (
                is_located and 2 * sum(map(len, content_blocks)) < sum(map(len, blocks))
            ):
                content_blocks = blocks
            texts.append(b" ".join(content_blocks))
            n_removed.append(len(blocks) - len(content_blocks))
        result = pa.table({"text": texts, "n_template_blocks": n_removed}).take(
            self._page_of_row
        )
        return result.add_column(0, "url", self._rows["url"]).add_column(
            0, "page_id", self._rows["page_id"]
        )


def _parse_pages(pages: list[bytes]) -> list[tuple[bytes, bool]]:
    parsed = (parse_page(html.decode(errors="replace")) for html in pages)
    return [("\n".join(page.blocks).encode(), page.is_located) for page in parsed]


def _find_large_hosts(pages: DataFrame, shard_bytes: int) -> Lookup:
    """Return `n_shards` and `n_host_pages` for hosts whose HTML exceeds `shard_bytes` or the average task size."""
    aggregations = {
        "n_bytes": total("octet_length(html)"),
        "n_host_pages": "count(DISTINCT page)",
    }
    hosts = materialize(pages.groupBy("host").agg(*to_aliased_columns(aggregations)))
    bytes_per_task = (
        hosts.selectExpr(total("n_bytes")).first()[0]
        // shuffle_partitions(pages.sparkSession)
        + 1
    )
    # Count each page as at least one kilobyte, so that a host with many empty pages is also sharded.
    n_shards = f"ceil(greatest(n_bytes / {min(shard_bytes, bytes_per_task)}, n_host_pages * 1024 / {shard_bytes}))"
    shard_counts = hosts.selectExpr(
        "host", "n_host_pages", f"least({n_shards}, n_host_pages) AS n_shards"
    )
    return Lookup(shard_counts.filter("n_shards > 1"), ["host"])


def _remove_templates_by_shard(pages: DataFrame, rule: TemplateRule) -> DataFrame:
    shards = pages.repartition(*_SHARD_KEY).groupBy(*_SHARD_KEY)

    def build_counts(
        rows: pa.Table, phrases: np.ndarray, page_counts: np.ndarray
    ) -> pa.Table:
        host_columns = {
            name: pa.repeat(rows[name][0], len(phrases)) for name in _LARGE_HOST_COLUMNS
        }
        return pa.table({**host_columns, "phrase": phrases, "n": page_counts})

    def find_candidates(rows: pa.Table) -> pa.Table:
        shard = _Shard(rows, rule)
        return build_counts(
            rows,
            *shard.stream.repeats(rule.nomination.pages_needed(len(shard.distinct))),
        )

    def count_candidates(rows: pa.Table, candidates: pa.Table) -> pa.Table:
        phrases = candidates["phrase"].to_numpy()
        return build_counts(
            rows,
            phrases,
            _Shard(rows, rule).stream.count_pages(phrases) if len(phrases) else phrases,
        )

    def clean_shard(rows: pa.Table, totals: pa.Table) -> pa.Table:
        n_host_pages = rows["n_host_pages"][0].as_py()
        return _Shard(rows, rule).cleaned(
            totals["phrase"].to_numpy(), totals["n"].to_numpy(), n_host_pages
        )

    def run_pass(
        counts: DataFrame, func: Callable[[pa.Table, pa.Table], pa.Table], schema: str
    ) -> DataFrame:
        """Apply `func` to each non-empty shard, passing it `counts` summed across all shards of its host."""
        host_totals = counts.groupBy(*_LARGE_HOST_COLUMNS, "phrase").agg(
            F.sum("n").alias("n")
        )
        candidates = host_totals.filter(
            f"100 * n >= {rule.nomination.min_percent} * n_host_pages"
        )
        replicated = candidates.selectExpr(
            "host AS to_host",
            "explode(sequence(0, n_shards - 1)) AS to_shard",
            "phrase",
            "n",
        )
        cogrouped = shards.cogroup(replicated.groupBy("to_host", "to_shard"))
        return cogrouped.applyInArrow(
            lambda rows, totals: func(rows, totals) if rows.num_rows else pa.table({}),
            schema,
        )

    return run_pass(
        run_pass(
            shards.applyInArrow(find_candidates, _PHRASE_COUNT_SCHEMA),
            count_candidates,
            _PHRASE_COUNT_SCHEMA,
        ),
        clean_shard,
        _RESULT_SCHEMA,
    )
