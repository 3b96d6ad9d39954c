"""Main text of web pages: a linear-chain conditional random field over their text blocks."""

from __future__ import annotations

import functools
import html
import math
import re
from collections import Counter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField

from reelstats.llm.batches import add_text_columns
from reelstats.llm.labelled_pages import MAIN_MARK, labelled_pages
from reelstats.sources import read_tables

TRAINING_PAGES = 600
TRAINING_PASSES = 6

# Elements whose content is never shown as text.
HIDDEN = {"script", "style", "noscript", "template", "textarea", "title", "iframe", "svg", "select", "option", "button", "head"}
# Elements whose content is not markup: only their own end tag ends them.
RAW = {"script", "style", "textarea", "title", "iframe", "noscript"}
# Elements that don't start a block of their own.
INLINE = {
    "a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd", "label",
    "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr",
}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
# Elements that may stand in the head; any other one ends it, as its end tag may be left out.
IN_HEAD = {"base", "link", "meta", "noscript", "script", "style", "template", "title"}
# Elements that the next one of their kind ends.
REPEATING = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th"), "option": ("option",)}

TAG = re.compile(r"""<!--|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^"'>]++|"[^"]*+"|'[^']*+')*+)>""")
NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.IGNORECASE)
ATTRIBUTE = re.compile(r"""([^\s"'>/=]+)(?:\s*=\s*(?:"[^"]*"|'[^']*'|[^\s"'>]+))?""")
NAME_PARTS = re.compile(r"[A-Za-z][a-z]+|[A-Z]+")


class Block(NamedTuple):
    text: str
    features: tuple[str, ...]


class _Open(NamedTuple):
    tag: str
    features: tuple[str, ...]
    hidden: bool


@functools.lru_cache(maxsize=20_000)
def _element_features(tag: str, attributes: str) -> tuple[str, ...]:
    """The tag itself and the words in its class, id and role."""
    words = {w.lower() for value in NAMED.findall(attributes) for w in NAME_PARTS.findall(value)}
    return (f"in {tag}", *sorted(f"named {w}" for w in words))


def _is_hidden(attributes: str) -> bool:
    """Whether one of the attributes is named hidden; the word may also stand in values."""
    return "hidden" in attributes.lower() and any(name.lower() == "hidden" for name in ATTRIBUTE.findall(attributes))


def _shape(text: str, linked: int, tag: str) -> tuple[str, ...]:
    ending = "sentence" if text[-1:] in ".!?…:\"'”»)" else "open"
    return (f"tag {tag}", f"size {min(len(text).bit_length(), 10)}", f"linked {round(4 * min(linked / len(text), 1))}", f"ends {ending}")


def read_blocks(page: str) -> list[Block]:
    """The text blocks of a page in order, each with features of its ancestors and its text.

    Character references are decoded and runs of white space become one space.
    Unclosed and misplaced tags are taken as browsers take them: a new block
    ends an open paragraph, and an end tag without its start is ignored.
    """
    blocks: list[Block] = []
    stack = [_Open("", (), False)]
    parts: list[str] = []
    linked = 0

    def flush() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(parts)).split())
        parts.clear()
        if text:
            tag = next((o.tag for o in reversed(stack) if o.tag not in INLINE), "")
            blocks.append(Block(text, (*stack[-1].features, *_shape(text.lstrip(MAIN_MARK) or text, linked, tag))))
        linked = 0

    def add(text: str) -> None:
        nonlocal linked
        if stack[-1].tag == "head" and text.strip():
            stack.pop()
        if text and not stack[-1].hidden:
            parts.append(text)
            if any(o.tag == "a" for o in stack):
                linked += len(text.strip())

    def close(names: tuple[str, ...], within: tuple[str, ...]) -> None:
        for depth in range(len(stack) - 1, 0, -1):
            if stack[depth].tag in names:
                del stack[depth:]
                return
            if stack[depth].tag in within:
                return

    at = 0
    while True:
        found = TAG.search(page, at)
        add(page[at : found.start() if found else len(page)])
        if not found:
            break
        at = found.end()
        ending, tag, attributes = found.groups()
        if tag is None:
            if found[0] == "<!--":
                stop = page.find("-->", at)
                at = len(page) if stop < 0 else stop + 3
            continue
        tag = tag.lower()
        if stack[-1].tag == "head" and not ending and tag not in IN_HEAD:
            stack.pop()
        if tag not in INLINE and tag != "br":
            flush()
        if tag == "br":
            add(" ")
        elif ending:
            close((tag,), ())
        elif tag not in VOID and not attributes.endswith("/"):
            if tag in REPEATING:
                close(REPEATING[tag], ("ul", "ol", "dl", "table"))
            elif tag not in INLINE:
                close(("p",), ("td", "th", "li", "div", "section", "article"))
            if tag in RAW:
                stop = re.compile(rf"</{tag}\b[^>]*>", re.IGNORECASE).search(page, at)
                at = stop.end() if stop else len(page)
                continue
            above = stack[-1]
            new = tuple(f for f in _element_features(tag, attributes) if f not in above.features) if tag not in INLINE else ()
            stack.append(_Open(tag, above.features + new, above.hidden or tag in HIDDEN or _is_hidden(attributes)))
    flush()
    return blocks


class BlockTagger(NamedTuple):
    """Weights for "this block is main text", and for each pair of neighbouring labels."""

    weights: dict[str, float]
    moves: tuple[tuple[float, float], tuple[float, float]]

    def main_score(self, block: Block) -> float:
        weights = self.weights
        return sum([weights.get(f, 0.0) for f in block.features])

    def decode(self, blocks: list[Block]) -> list[bool]:
        """The most probable labels of a page's blocks together (Viterbi)."""
        (stay_out, enter), (leave, stay_in) = self.moves
        out, main = 0.0, self.weights.get("start", 0.0)
        came: list[tuple[bool, bool]] = []
        for number, block in enumerate(blocks):
            if number:
                came.append((main + leave > out + stay_out, main + stay_in > out + enter))
                out, main = max(out + stay_out, main + leave), max(out + enter, main + stay_in)
            main += self.main_score(block)
        labels = [main > out] if blocks else []
        for from_main in reversed(came):
            labels.append(from_main[labels[-1]])
        return labels[::-1]


def _log_sum(a: float, b: float) -> float:
    high = max(a, b)
    return high + math.log1p(math.exp(min(a, b) - high))


def train_tagger(pages: list[tuple[list[Block], list[bool]]], passes: int = TRAINING_PASSES, rate: float = 0.1, decay: float = 1e-4) -> BlockTagger:
    """Fit the field by stochastic gradient ascent on the likelihood of the labels, with forward-backward sums."""
    weights: Counter[str] = Counter()
    moves = [[0.0, 0.0], [0.0, 0.0]]
    for _ in range(passes):
        for blocks, labels in pages:
            if not blocks:
                continue
            scores = [(0.0, sum(weights[f] for f in b.features)) for b in blocks]
            scores[0] = (0.0, scores[0][1] + weights["start"])
            forward = [scores[0]]
            for s in scores[1:]:
                last = forward[-1]
                forward.append(tuple(s[y] + _log_sum(last[0] + moves[0][y], last[1] + moves[1][y]) for y in (0, 1)))
            backward = [(0.0, 0.0)]
            for s in reversed(scores[1:]):
                after = backward[-1]
                backward.append(tuple(_log_sum(moves[y][0] + s[0] + after[0], moves[y][1] + s[1] + after[1]) for y in (0, 1)))
            backward.reverse()
            total = _log_sum(*forward[-1])
            change = [[0.0, 0.0], [0.0, 0.0]]
            for i, (block, label) in enumerate(zip(blocks, labels)):
                step = rate * (label - math.exp(forward[i][1] + backward[i][1] - total))
                for feature in (*block.features, *(("start",) if i == 0 else ())):
                    weights[feature] += step - rate * decay * weights[feature]
                if i:
                    change[labels[i - 1]][label] += 1.0
                    for a in (0, 1):
                        for b in (0, 1):
                            change[a][b] -= math.exp(forward[i - 1][a] + moves[a][b] + scores[i][b] + backward[i][b] - total)
            for a in (0, 1):
                for b in (0, 1):
                    moves[a][b] += rate * change[a][b] / len(blocks)
    return BlockTagger(dict(weights), (tuple(moves[0]), tuple(moves[1])))


def labelled_blocks(page: str) -> tuple[list[Block], list[bool]]:
    """Blocks and labels of a page whose main blocks are marked."""
    marked = read_blocks(page)
    return [Block(b.text.lstrip(MAIN_MARK), b.features) for b in marked], [b.text.startswith(MAIN_MARK) for b in marked]


@functools.cache
def default_tagger() -> BlockTagger:
    """The tagger fitted to the library's own labelled pages."""
    return train_tagger([labelled_blocks(page) for page in labelled_pages(TRAINING_PAGES)])


def main_text(page: str, tagger: BlockTagger) -> str:
    blocks = read_blocks(page)
    return "\n".join(block.text for block, main in zip(blocks, tagger.decode(blocks)) if main)


def extract_text(pages: DataFrame, source: str = "html") -> DataFrame:
    """Add ``text``, the main text of each page, and ``n_chars``, its characters.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts and
    reader comments are left out; the blocks kept are joined by line feeds.  A
    null or empty page, and one without main text, give an empty text.
    Existing columns of these names are replaced.  Repeated rows stay.
    """
    tagger = default_tagger()

    def compute(sources):
        texts = [main_text(page or "", tagger) for page in sources]
        return [pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())]

    return add_text_columns(pages, source, [StructField("text", StringType()), StructField("n_chars", LongType())], compute)


def run_extract_text(spark: SparkSession, table_dir: str) -> DataFrame:
    """Main text of every page."""
    (pages,) = read_tables(spark, table_dir, "pages")
    return extract_text(pages.select("page_id", "url", "html")).drop("html")
