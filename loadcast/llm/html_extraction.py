"""Extract the main text of web pages with a tree-structured graphical model over their elements.

Each node is classified as boilerplate, content or mixed. Node features score each state, and
parent-child potentials propagate that evidence through the tree, so a two-word paragraph inside an
article is kept while a long comment in a comments section is dropped. A text block is kept if its
marginal probability of not being boilerplate meets the threshold.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from difflib import SequenceMatcher

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    make_valid_utf8,
    regexp_count,
    xxhash64,
)

from loadcast.llm.html_tree import TEXT, Node, parse_page
from loadcast.llm.page_layouts import generate_synthetic_pages
from loadcast.llm.runtime import batch_by_size, map_rows
from loadcast.llm.text import text_or_empty, get_column_type
from loadcast.llm.tree_model import TreeModel, fit_tree_model

STATES = BOILERPLATE, MIXED, CONTENT = range(3)
# Limits on the number of input pages used for training and on the characters per page.
TRAINING_PAGES = 100
TRAINING_PAGE_CHARS = 2**18
SYNTHETIC_PAGES = 600

_BATCH_CHARS = 2**20
_ARTICLE_START = r"(?i)<article[\s>]"


def node_states(nodes: Sequence[Node], main_text: str) -> list[int]:
    """Label each node by aligning the page's text blocks with the lines of its known main text."""
    leaf_indices = [idx for idx, node in enumerate(nodes) if node.tag == TEXT]
    lines = [" ".join(line.split()) for line in main_text.split("\n")]
    matcher = SequenceMatcher(
        None, [nodes[idx].text for idx in leaf_indices], lines, autojunk=False
    )
    match_counts = [0] * len(nodes)
    for start, _, size in matcher.get_matching_blocks():
        for idx in leaf_indices[start : start + size]:
            match_counts[idx] = 1
    for idx in range(len(nodes) - 1, 0, -1):
        match_counts[nodes[idx].parent] += match_counts[idx]
    return [
        BOILERPLATE if not count else CONTENT if count == node.blocks else MIXED
        for count, node in zip(match_counts, nodes)
    ]


def _sample_training_pages(pages: DataFrame, max_pages: int) -> DataFrame:
    eligible_pages = pages.filter(length(concat(*pages.columns)) <= TRAINING_PAGE_CHARS)
    return eligible_pages.orderBy(xxhash64(*pages.columns)).limit(max_pages)


def extract_article_text(html: str) -> str | None:
    """Return the text of a page's ``article`` element, excluding parts marked as boilerplate.

    Return None if the element holds at most half of the page's non-boilerplate text, since it may
    then be only a teaser.
    """
    nodes = parse_page(html)
    is_candidate = [True]
    is_main = [False]
    for node in nodes[1:]:
        is_candidate.append(
            is_candidate[node.parent] and node.hints <= {"article", "header"}
        )
        is_main.append(
            is_candidate[-1] and (node.tag == "article" or is_main[node.parent])
        )
    text = _join_text_blocks(nodes, is_main)
    return text if 2 * len(text) > len(_join_text_blocks(nodes, is_candidate)) else None


def label_by_markup(
    pages: DataFrame, max_pages: int = TRAINING_PAGES, html_col: str = "html"
) -> DataFrame:
    """Return a sample of pages weakly labelled from their markup, as ``html`` and ``main_text``.

    Only pages with exactly one ``article`` element are eligible; see ``extract_article_text``.
    """

    def label_rows(rows: Iterator[tuple]) -> Iterator[tuple]:
        return (
            (html, text) for (html,) in rows if (text := extract_article_text(html))
        )

    pages = pages.select(make_valid_utf8(text_or_empty(html_col)).alias("html"))
    article_pages = pages.filter(regexp_count("html", lit(_ARTICLE_START)) == 1)
    sample = _sample_training_pages(article_pages, max_pages)
    return map_rows(sample, label_rows, "html STRING, main_text STRING")


def train_extractor(
    labelled_pages: DataFrame | None = None,
    max_pages: int = TRAINING_PAGES,
    drawn: int = SYNTHETIC_PAGES,
) -> TreeModel:
    """Fit the model on labelled pages with ``html`` and ``main_text`` (one text block per line).

    Up to ``max_pages`` pages are sampled by hash, skipping rows with a null. ``drawn`` is the
    number of synthetic pages in other layouts added to help the model generalize to unseen sites.
    """
    examples = list(generate_synthetic_pages(drawn))
    if labelled_pages is not None:
        examples += _sample_training_pages(
            labelled_pages.select("html", "main_text"), max_pages
        ).collect()
    if not examples:
        raise ValueError("There is no labelled page to train on.")
    trees = [parse_page(html) for html, _ in examples]
    labels = map(node_states, trees, (main_text for _, main_text in examples))
    return fit_tree_model(
        trees, [state for page in labels for state in page], len(STATES)
    )


def predict_main_texts(
    model: TreeModel, pages: Iterable[str], threshold: float = 0.5
) -> list[str]:
    """Predict the main text of each HTML page."""
    trees = [parse_page(html) for html in pages]
    is_content = iter(
        (1 - model.marginals(trees)[:, BOILERPLATE] >= threshold).tolist()
    )
    return [_join_text_blocks(nodes, is_content) for nodes in trees]


def _join_text_blocks(nodes: Sequence[Node], mask: Iterable[bool]) -> str:
    return "\n".join(
        node.text for node, keep in zip(nodes, mask) if keep and node.tag == TEXT
    )


def extract_main_text(
    pages: DataFrame,
    model: TreeModel,
    threshold: float = 0.5,
    keep_cols: Sequence[str] = ("page_id", "url"),
    html_col: str = "html",
) -> DataFrame:
    """Return one row per input row, with ``keep_cols`` and the page's main ``text``.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    with newlines in document order. Pages are parsed in full regardless of length or depth, and no
    shuffle is needed. A null or empty page, or one without an article, yields an empty string.
    ``threshold`` is inclusive. Duplicate rows are preserved, ``keep_cols`` may contain nulls, and
    other columns are ignored.
    """

    def extract_rows(rows: Iterator[tuple]) -> Iterator[tuple]:
        for batch in batch_by_size(rows, lambda row: len(row[-1]) + 100, _BATCH_CHARS):
            texts = predict_main_texts(model, (row[-1] for row in batch), threshold)
            yield from ((*row[:-1], text) for row, text in zip(batch, texts))

    aliases = [f"kept_{idx}" for idx in range(len(keep_cols))]
    fields = [
        f"{alias} {get_column_type(pages, column)}"
        for alias, column in zip(aliases, keep_cols)
    ]
    input_df = pages.select(*keep_cols, make_valid_utf8(text_or_empty(html_col))).toDF(
        *aliases, "html"
    )
    return map_rows(input_df, extract_rows, ", ".join([*fields, "text STRING"])).toDF(
        *keep_cols, "text"
    )
