"""Main text extraction for web pages, using wrapper induction to learn each site's template."""

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starforge.llm.arrays import batch_slices
from starforge.llm.columns import column, to_utc_timestamps, pack_row, unpack_row, utf8
from starforge.llm.page_trees import (
    IN_ARTICLE,
    IN_MAIN,
    UNMARKED,
    Block,
    Node,
    parse_page,
)
from starforge.operators.joins import lookup_join
from starforge.sources.scratch import materialize, drop_materialized

HOST_PATTERN = r"^\s*(?:(?:[a-z][a-z0-9+.-]*:)?//)?(?:[^/?#@]*@)?([^/?#:\s]*)"
COHORT_KEYS = ("host", "cohort")
COHORT_BYTES = 32 << 20
# Cohorts that duplicates inflate beyond this multiple of the target size are deduplicated first.
SKEW_FACTOR = 2
# Longer child lists are first split along an optimal alignment to save time and memory.
STRETCH = 48
# Text is boilerplate if it appears in the same node on at least this fraction and number of pages.
BOILERPLATE_RATIO = 0.8
MIN_DISTINCT_PAGES = 2
MIN_DISTINCT_PAGES_IN_ARTICLE = 5
MAX_LINK_DENSITY = 0.6
MIN_MARKED_RATIO = 0.3


def extract_main_text(
    pages: DataFrame,
    html_col: str = "html",
    url_col: str = "url",
    id_col: str = "page_id",
    cohort_pages: int = 64,
) -> DataFrame:
    """Replace each page's HTML with its main ``text``, one line per block in document order.

    Each host's distinct pages are hash-partitioned into cohorts of about ``cohort_pages``, so every
    page is used and large hosts are spread across tasks. The DOM trees in a cohort are aligned by
    simple tree matching. Text that is constant in a node is boilerplate; nodes where it varies are
    content slots. Ads, menus and comments also vary, so slots are excluded if they are marked up
    as such, consist mostly of links, or fall outside what the site marks as its article.

    Character references are decoded and whitespace is collapsed. Null or empty HTML yields empty
    text. Malformed, deeply nested and long markup is parsed in full. Pages without a URL are
    grouped under one host. Duplicate pages are parsed once and get the same text, so duplicate
    rows do not affect the results. Single-page hosts rely on markup alone. Empty input returns an
    empty DataFrame.
    """
    url = F.coalesce(F.lower(column(url_col)), F.lit(""))
    df = pages.select(
        pack_row(pages, html_col),
        F.regexp_extract(url, HOST_PATTERN, 1).alias("host"),
        F.unhex(F.sha2(utf8(html_col), 256)).alias("digest"),
        utf8(html_col).alias("html"),
    )
    distinct_pages = materialize(df.groupBy("host", "digest").count())
    num_cohorts = F.ceil(F.count("*") / cohort_pages).alias("cohorts")
    large_hosts = materialize(
        distinct_pages.groupBy("host").agg(num_cohorts).filter("cohorts > 1")
    )
    skewed_cohorts = materialize(
        _with_cohort(distinct_pages, large_hosts)
        .groupBy(*COHORT_KEYS)
        .agg(F.sum("count").alias("rows"))
        .filter(F.col("rows") > SKEW_FACTOR * cohort_pages)
        .select(*COHORT_KEYS)
    )
    drop_materialized(distinct_pages)
    df = _with_cohort(df, large_hosts)
    if skewed_cohorts.isEmpty():
        return unpack_row(_extract_by_cohort(df), "text")
    regular_df, skewed_df = (
        lookup_join(df, skewed_cohorts, COHORT_KEYS, how)
        for how in ("left_anti", "left_semi")
    )
    return unpack_row(
        _extract_by_cohort(regular_df).union(_extract_deduplicated(skewed_df)), "text"
    )


def _with_cohort(df: DataFrame, large_hosts: DataFrame) -> DataFrame:
    cohort = F.pmod(F.xxhash64("digest"), F.coalesce("cohorts", F.lit(1)))
    return lookup_join(df, large_hosts, ["host"], "left").withColumn("cohort", cohort)


def _extract_by_cohort(df: DataFrame) -> DataFrame:
    """Return each ``row`` with its extracted ``text``, processing each cohort in a single task."""
    schema = StructType([df.schema["row"]]).add("text", "string")
    cohorts = df.select(*COHORT_KEYS, "row", "html").groupBy(*COHORT_KEYS)
    return cohorts.applyInArrow(_extract_cohort, schema)


def _extract_deduplicated(df: DataFrame) -> DataFrame:
    """Like :func:`_extract_by_cohort`, but deduplicate pages first and join the text back."""
    df = df.withColumn("page", F.struct("host", "digest"))
    pages = df.groupBy(*COHORT_KEYS, F.col("page").alias("row")).agg(
        F.first("html").alias("html")
    )
    texts = materialize(_extract_by_cohort(pages).toDF("page", "text"))
    return lookup_join(df.select("row", "page"), texts, ["page"]).select("row", "text")


def extract_site_texts(htmls: list[str]) -> list[str]:
    """Return the main text of each page. All pages should come from the same site."""
    pages = [parse_page(page_id, html) for page_id, html in enumerate(htmls)]
    wrapper = Node("")
    for page in pages:
        _merge_into_wrapper(wrapper, page.root, match_trees(wrapper, page.root)[1])
    content = _varying_blocks([leaf.blocks for leaf in wrapper.leaves()])

    # Teasers are often marked as articles too, so only use a marking that covers enough text.
    required_marking = UNMARKED
    for marking in (IN_MAIN, IN_ARTICLE):
        if _count_chars(
            b for b in content if b.marking >= marking
        ) >= MIN_MARKED_RATIO * _count_chars(content):
            required_marking = marking
    lines = [[] for _ in pages]
    for block in sorted(content):
        if block.marking >= min(required_marking, pages[block.page].marking):
            lines[block.page].append(block.text)
    return ["\n".join(page_lines) for page_lines in lines]


def match_trees(a: Node, b: Node) -> tuple[int, list[tuple]]:
    """Find a maximum matching that preserves order and parents (simple tree matching; Yang, 1991).

    Returns the number of matched nodes and a list of ``(index_a, index_b, child_pairs)`` tuples,
    one per matched pair of children.
    """
    if a.label != b.label:
        return 0, []
    size, pairs = 1, []
    for range_a, range_b in _split_alignment_ranges(a.children, b.children):
        prev_row = [(0, ())] * (len(range_b) + 1)
        for i in range_a:
            row = [(0, ())]
            for j, diagonal, upper in zip(range_b, prev_row, prev_row[1:]):
                best = row[-1] if row[-1][0] > upper[0] else upper
                match_size, child_pairs = match_trees(a.children[i], b.children[j])
                if diagonal[0] + match_size > best[0]:
                    best = diagonal[0] + match_size, (*diagonal[1], (i, j, child_pairs))
                row.append(best)
            prev_row = row
        size += prev_row[-1][0]
        pairs += prev_row[-1][1]
    return size, pairs


def _split_alignment_ranges(a: list[Node], b: list[Node]) -> list[tuple[range, range]]:
    """Split two lists into short range pairs along an optimal alignment (Hirschberg, 1975)."""
    if min(len(a), len(b)) <= STRETCH:
        return [(range(len(a)), range(len(b)))]
    cache = _MatchSizeCache(a, b)
    ranges = []
    stack = [(range(len(a)), range(len(b)))]
    while stack:
        range_a, range_b = stack.pop()
        if min(len(range_a), len(range_b)) <= STRETCH:
            ranges.append((range_a, range_b))
            continue
        upper = range_a[: len(range_a) // 2]
        lower = range_a[len(range_a) // 2 :]
        scores = (
            cache.by_prefix(upper, range_b)
            + cache.by_prefix(lower[::-1], range_b[::-1])[::-1]
        )
        split_index = scores.argmax()
        stack += [(lower, range_b[split_index:]), (upper, range_b[:split_index])]
    return ranges


class _MatchSizeCache:
    """Match sizes between two lists of trees, computed once per pair of distinct signatures."""

    def __init__(self, a: list[Node], b: list[Node]):
        (self._ours, trees_a), (self._theirs, trees_b) = _group_by_signature(
            a
        ), _group_by_signature(b)
        self._their_kinds = len(trees_b)
        ids_by_label = defaultdict(list)
        for sig_id, tree in enumerate(trees_b):
            ids_by_label[tree.label].append(sig_id)
        self._partners = []
        for tree in trees_a:
            sig_ids = ids_by_label[tree.label]
            sizes = np.array(
                [_match_size(tree, trees_b[sig_id]) for sig_id in sig_ids], np.int32
            )
            self._partners.append((sig_ids, sizes))

    def by_prefix(self, range_a: range, range_b: range) -> np.ndarray:
        """Return the best match size of ``range_a`` for each prefix length 0..n of ``range_b``."""
        columns = self._theirs[range_b]
        row = np.zeros(len(range_b) + 1, np.int32)
        for i in range_a:
            sig_ids, sizes = self._partners[self._ours[i]]
            match_sizes = np.zeros(self._their_kinds, np.int32)
            match_sizes[sig_ids] = sizes
            row[1:] = np.maximum.accumulate(
                np.maximum(row[1:], row[:-1] + match_sizes[columns])
            )
        return row


def _match_size(a: Node, b: Node) -> int:
    """Return the same node count as :func:`match_trees` without building the pairs."""
    if a.label != b.label:
        return 0
    children_a, children_b = a.children, b.children
    if min(len(children_a), len(children_b)) > STRETCH:
        return (
            1
            + _MatchSizeCache(children_a, children_b).by_prefix(
                range(len(children_a)), range(len(children_b))
            )[-1]
        )
    row = [0] * (len(children_b) + 1)
    for child_a in children_a:
        prev_row, row = row, [0]
        for child_b, diagonal, upper in zip(children_b, prev_row, prev_row[1:]):
            row.append(max(row[-1], upper, diagonal + _match_size(child_a, child_b)))
    return 1 + row[-1]


def _group_by_signature(trees: list[Node]) -> tuple[np.ndarray, list[Node]]:
    """Return each tree's signature ID and one representative tree per ID."""
    id_by_signature = {}
    sig_ids = [
        id_by_signature.setdefault(_tree_signature(tree), len(id_by_signature))
        for tree in trees
    ]
    return np.array(sig_ids), list(dict(zip(sig_ids, trees)).values())


def _tree_signature(tree: Node) -> tuple:
    return tree.label, *map(_tree_signature, tree.children)


def _merge_into_wrapper(wrapper: Node, page: Node, pairs: list[tuple]) -> None:
    """Add a page's blocks to the matching wrapper nodes and insert its unmatched nodes in order."""
    wrapper.blocks += page.blocks
    children, next_i, next_j = [], 0, 0
    for i, j, child_pairs in pairs:
        _merge_into_wrapper(wrapper.children[i], page.children[j], child_pairs)
        children += [
            *wrapper.children[next_i:i],
            *page.children[next_j:j],
            wrapper.children[i],
        ]
        next_i, next_j = i + 1, j + 1
    wrapper.children = [*children, *wrapper.children[next_i:], *page.children[next_j:]]


def _varying_blocks(slots: list[list[Block]]) -> list[Block]:
    slots = [slot for slot in slots if not _is_menu(slot)]
    blocks_by_page = defaultdict(list)
    for block in sorted(block for slot in slots for block in slot):
        blocks_by_page[block.page].append(block)
    distinct_pages = _select_distinct_pages(blocks_by_page)

    varying, constant = [], []
    for slot in slots:
        occurrences = {
            (block.text, block.page) for block in slot if block.page in distinct_pages
        }
        support = Counter(text for text, _ in occurrences)
        min_support = max(
            BOILERPLATE_RATIO * len({page for _, page in occurrences}),
            MIN_DISTINCT_PAGES,
        )
        # Sentences can legitimately repeat in body text, so its boilerplate threshold is stricter.
        strict_support = max(
            BOILERPLATE_RATIO * len(distinct_pages), MIN_DISTINCT_PAGES_IN_ARTICLE
        )
        is_body_text = min(support.values(), default=0) < min_support
        for block in slot:
            threshold = (
                strict_support
                if is_body_text or block.marking == IN_ARTICLE
                else min_support
            )
            (constant if support[block.text] >= threshold else varying).append(block)

    # Mostly constant articles are versions of the same document, not boilerplate.
    shared_blocks = [block for block in constant if block.marking == IN_ARTICLE]
    return (
        varying + shared_blocks
        if _count_chars(shared_blocks) > _count_chars(varying)
        else varying
    )


def _select_distinct_pages(blocks_by_page: dict[int, list[Block]]) -> set[int]:
    """Drop near-duplicates: select a page if at least 10% of its text is new to the selection."""
    distinct_pages, seen_texts = set(), set()
    for page, blocks in blocks_by_page.items():
        if 10 * _count_chars(
            block for block in blocks if block.text not in seen_texts
        ) >= _count_chars(blocks):
            distinct_pages.add(page)
            seen_texts.update(block.text for block in blocks)
    return distinct_pages


def _is_menu(slot: list[Block]) -> bool:
    linked_chars = sum(
        block.linked_chars for block in slot if block.marking != IN_ARTICLE
    )
    return linked_chars > MAX_LINK_DENSITY * _count_chars(slot)


def _count_chars(blocks) -> int:
    return sum(len(block.text) for block in blocks)


def _extract_cohort(cohort: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Extract a cohort's text, flushing whenever the buffered HTML exceeds ``COHORT_BYTES``.

    Only distinct pages count towards the limit, regardless of how the rows are batched.
    """
    id_by_html, buffered = {}, []
    for batch in cohort:
        page_ids = [
            id_by_html.setdefault(html.as_py(), len(id_by_html))
            for html in batch["html"]
        ]
        # Copy the rows so they do not keep the whole batch in memory.
        buffered.append((to_utc_timestamps(pa.concat_arrays([batch["row"]])), page_ids))
        if sum(map(len, id_by_html)) > COHORT_BYTES:
            yield from _attach_texts(buffered, id_by_html)
            id_by_html, buffered = {}, []
    yield from _attach_texts(buffered, id_by_html)


def _attach_texts(
    buffered: list[tuple], id_by_html: dict[bytes, int]
) -> Iterator[pa.RecordBatch]:
    if not id_by_html:
        return
    htmls, text_by_id = sorted(id_by_html), {}
    for chunk in batch_slices([len(html) for html in htmls], COHORT_BYTES):
        extracted = extract_site_texts(
            [html.decode(errors="replace") for html in htmls[chunk]]
        )
        text_by_id.update(zip(map(id_by_html.get, htmls[chunk]), extracted))
    for rows, page_ids in buffered:
        batch_texts = pa.array(
            [text_by_id[page_id] for page_id in page_ids], pa.string()
        )
        yield pa.record_batch([rows, batch_texts], names=["row", "text"])
