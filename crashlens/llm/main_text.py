"""The main text of web pages, found by boosted trees over the nodes of the page."""

from __future__ import annotations

import random
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.llm.dom import Measured, Node, block_text, features, parse, walk

#: How sites mark up their main text, and what stands around or inside it.
MAIN_STYLES = ["article", "main", "div content", "div post body", "div entry content", "section story", "div article",
               "div text", "div", "section", "article post", "div main", "td", "div page"]
MENUS = ["nav", "div menu", "ul nav", "div navbar", "header", "div header", "div breadcrumbs", "ul pagination",
         "div related", "aside related", "div tags", "div share social", "div"]
PROSE = ["aside", "aside sidebar", "div sidebar", "div widget", "div comments", "section comments", "div comment",
         "ul comments", "div respond", "div ad", "div advertisement", "div promo", "div sponsored", "div cookie notice",
         "div consent", "div notice", "div alert", "div popup", "div newsletter", "footer", "div footer",
         "div copyright legal", "header", "form", "form search", "form login", "form subscribe"]


def _element(style: str) -> Node:
    tag, *marks = style.split()
    return Node(tag, set(marks))


def _main_node(root: Node) -> Node | None:
    marked = [m for m in walk(root) if m.node.tag in ("article", "main") and m.chars]
    return max(marked, key=lambda m: m.chars).node if marked else None


def _restyled(root: Node, rng: random.Random) -> tuple[Node, set[int]] | None:
    """A labelled example made from a page that marks its main text.

    Keeps the page's own words but takes new markup for the main text and
    adds menus, notices, adverts, forms and comments in the page's own
    words, so that neither one tag nor the wording gives the answer away.
    Returns the new tree and the ids of the nodes that hold main text.
    """
    main = _main_node(root)
    if main is None:
        return None
    blocks = [m.node for m in walk(main) if any(isinstance(p, str) and p.strip() for p in m.node.parts)]
    words = " ".join(p for b in blocks for p in b.parts if isinstance(p, str)).split()
    # Articles of every length, short ones too.
    blocks = blocks[: rng.choice([1, 2, 4, len(blocks), len(blocks)])]
    blocks = [Node(b.tag, set(b.marks), [p for p in b.parts if isinstance(p, str)], b.link_chars) for b in blocks]

    def some(n: int) -> str:
        at = rng.randrange(max(1, len(words) - n))
        return " ".join(words[at : at + n])

    def menu() -> Node:
        box, items = _element(rng.choice(MENUS)), rng.randint(2, 9)
        for _ in range(items):
            text = some(rng.randint(1, 5))
            box.parts.append(Node("li", set(), [text], len(text)))
        return box

    def prose() -> Node:
        box = _element(rng.choice(PROSE))
        for _ in range(rng.randint(1, 4)):
            inner = Node(rng.choice(["p", "p", "div", "li"]), set(), [some(rng.choice([3, 8, 20, 60]))])
            box.parts.append(inner)
        if rng.random() < 0.3:
            box.parts = [some(rng.randint(3, 25))]
        return box

    noise = [rng.choice([menu, prose])() for _ in range(rng.randint(2, 7))]
    inside = [n for n in noise if rng.random() < 0.2 and n.tag != "div" or n.marks and rng.random() < 0.2]
    outside = [n for n in noise if not any(n is x for x in inside) and (n.marks or n.tag != "div")]
    body = _element(rng.choice(MAIN_STYLES))
    body.parts = [*blocks, *inside]
    at = rng.randint(0, len(outside))
    page = Node("body", set(), [*outside[:at], body, *outside[at:]])
    good = {id(page), id(body), *map(id, blocks)}
    if rng.random() < 0.4:
        wrapper = Node("div", set(rng.choice([[], ["wrapper"], ["container"], ["page"]])), page.parts)
        page.parts = [wrapper]
        good.add(id(wrapper))
    return page, good


def training_nodes(pages: DataFrame, examples: int, variants: int, page_id: str, html: str) -> DataFrame:
    """Features and labels of nodes from at most ``examples`` pages that mark their main text.

    Of all pages with an article or main element outside comments and
    scripts, those with the lowest id hash are taken.
    """
    order = F.xxhash64(page_id)
    markup = F.regexp_replace(html, r"(?is)<!--.*?-->|<(script|style|template|noscript)\b.*?</\1", "")
    pages = pages.where(markup.rlike(r"(?i)<(article|main)[\s/>]"))
    chosen = pages.select(order.alias("rank")).distinct().orderBy("rank").limit(examples)
    last = chosen.agg(F.max("rank")).first()[0]

    def nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, labels = [], []
            for rank, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                root = parse(text.as_py() or "")
                for variant in range(variants):
                    example = _restyled(root, random.Random(rank * variants + variant))
                    if example:
                        measured = walk(example[0])
                        rows += features(measured)
                        labels += [float(id(m.node) in example[1]) for m in measured]
            yield pa.RecordBatch.from_arrays(
                [pa.array(rows, pa.list_(pa.float64())), pa.array(labels, pa.float64())], ["features", "label"]
            )

    sample = pages.where(order <= F.lit(last)).dropDuplicates([page_id]).select(order.alias("rank"), html)
    return sample.mapInArrow(nodes, "features array<double>, label double")


@dataclass(frozen=True)
class Trees:
    """Boosted trees as arrays: one row per tree, one column per tree node."""

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    depth: int

    def log_odds(self, rows: np.ndarray) -> np.ndarray:
        trees = np.arange(len(self.feature))
        at = np.zeros((len(rows), len(trees)), np.int64)
        for _ in range(self.depth):
            feature = self.feature[trees, at]
            low = np.take_along_axis(rows, feature, 1) <= self.threshold[trees, at]
            at = np.where(low, self.left[trees, at], self.right[trees, at])
        return 2 * self.value[trees, at].sum(1)


def train(pages: DataFrame, examples: int = 300, variants: int = 6, trees: int = 30, depth: int = 5,
          page_id: str = "page_id", html: str = "html") -> Trees | None:
    """Trees that tell main text from the rest; None if no page marks its main text.

    The sample is bounded by ``examples`` pages; everything else here works
    on all pages.
    """
    nodes = training_nodes(pages, examples, variants, page_id, html).cache()
    if nodes.select("label").distinct().count() < 2:
        return None
    model = GBTClassifier(maxIter=trees, maxDepth=depth, stepSize=0.3, seed=20).fit(
        nodes.select(array_to_vector("features").alias("features"), "label")
    )
    nodes.unpersist()
    size = 2 ** (depth + 1)
    feature, left, right = (np.zeros((trees, size), np.int64) for _ in range(3))
    threshold, value = np.full((trees, size), np.inf), np.zeros((trees, size))
    for t, (tree, weight) in enumerate(zip(model.trees, model.treeWeights)):
        todo, free = [(tree._call_java("rootNode"), 0)], 1
        while todo:
            node, at = todo.pop()
            left[t, at] = right[t, at] = at
            if node.subtreeDepth():
                feature[t, at] = node.split().featureIndex()
                threshold[t, at] = node.split().threshold()
                left[t, at], right[t, at] = free, free + 1
                todo += [(node.leftChild(), free), (node.rightChild(), free + 1)]
                free += 2
            else:
                value[t, at] = weight * node.prediction()
    return Trees(feature, threshold, left, right, value, depth)


def decode(nodes: list[Measured], log_odds: np.ndarray) -> list[bool]:
    """The likeliest labels in which no node is main text inside one that is not.

    Bottom up, each node's best gain is its own log odds plus what its
    children gain, or nothing if the whole subtree is left out.  The page
    itself always counts, so a page without markup keeps its text.
    """
    gain = log_odds.tolist()
    for i in range(len(nodes) - 1, 0, -1):
        gain[nodes[i].parent] += max(0.0, gain[i])
    kept = [True]
    for i in range(1, len(nodes)):
        kept.append(kept[nodes[i].parent] and gain[i] > 0)
    return kept


def _joined(root: Node, kept: dict[int, bool]) -> str:
    blocks, todo = [], [root]
    while todo:
        part = todo.pop()
        if isinstance(part, str):
            blocks.append(block_text(part))
        elif kept[id(part)]:
            todo += reversed(part.parts)
    return "\n\n".join(b for b in blocks if b)


def extract(pages: DataFrame, trees: Trees | None, html: str = "html") -> DataFrame:
    """``pages`` with ``text``: the main text, blocks in page order with an empty line between.

    White space inside a block becomes one space and character references
    are decoded.  A null or empty page has an empty text; without ``trees``
    every visible block is kept.  Repeated pages give repeated texts.  Other
    columns stay, but one called ``text`` is replaced.
    """
    schema = pages.drop("text").schema.add("text", "string")

    def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for value in batch.column(batch.schema.get_field_index(html)):
                root = parse(value.as_py() or "")
                nodes = walk(root)
                odds = trees.log_odds(np.array(features(nodes))) if trees else np.ones(len(nodes))
                found.append(_joined(root, dict(zip((id(m.node) for m in nodes), decode(nodes, odds)))))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(found, pa.string())], [*batch.schema.names, "text"]
            )

    return pages.drop("text").mapInArrow(texts, schema)
